"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from curalink.plans import candidates, catalog_reports, curation, incremental, learning, mention_audits, missed_links, publishing, raw_load, registry_audits, reports, sketches, stored_view, studies
from curalink.streaming import streams

JOBS = {
    "registry_ingest": registry_audits.registry_ingest,
    "trials_with_text": registry_audits.trials_with_text,
    "trials_without_url": registry_audits.trials_without_url,
    "registry_preview": registry_audits.registry_preview,
    "title_bytes_hex": registry_audits.title_bytes_hex,
    "empty_registry_columns": registry_audits.empty_registry_columns,
    "feed_encoding_audit": registry_audits.feed_encoding_audit,
    "registry_column_encodings": registry_audits.registry_column_encodings,
    "registry_byte_table": registry_audits.registry_byte_table,
    "registry_row_quarantine": registry_audits.registry_row_quarantine,
    "registry_snapshot_diff": registry_audits.registry_snapshot_diff,
    "registry_trial_history": registry_audits.registry_trial_history,
    "trial_mentions": mention_audits.trial_mentions,
    "compound_synonyms": mention_audits.compound_synonyms,
    "resolved_mentions": mention_audits.resolved_mentions,
    "unresolved_names": mention_audits.unresolved_names,
    "registry_drug_counts": mention_audits.registry_drug_counts,
    "registry_trial_types": mention_audits.registry_trial_types,
    "drug_case_collisions": mention_audits.drug_case_collisions,
    "top_case_group_counts": mention_audits.top_case_group_counts,
    "drug_spelling_variants": mention_audits.drug_spelling_variants,
    "compound_type_breakdown": mention_audits.compound_type_breakdown,
    "compound_cooccurrence": mention_audits.compound_cooccurrence,
    "compound_trial_counts_by_snapshot": mention_audits.compound_trial_counts_by_snapshot,
    "compound_first_listed": mention_audits.compound_first_listed,
    "mention_outcomes": mention_audits.mention_outcomes,
    "correction_usage": mention_audits.correction_usage,
    "shared_aliases": mention_audits.shared_aliases,
    "alias_conflict_resolution": mention_audits.alias_conflict_resolution,
    "alias_groups": mention_audits.alias_groups,
    "candidate_table": candidates.candidate_table,
    "candidate_table_by_synonym": candidates.candidate_table_by_synonym,
    "ignore_list_ingest": curation.ignore_list_ingest,
    "cid_lookup_table": curation.cid_lookup_table,
    "missing_compounds": curation.missing_compounds,
    "lookup_retry_queue": curation.lookup_retry_queue,
    "ignore_list_proposals": curation.ignore_list_proposals,
    "catalog_cid_check": curation.catalog_cid_check,
    "catalog_update_proposals": curation.catalog_update_proposals,
    "missing_queue_delta": curation.missing_queue_delta,
    "correction_suggestions": curation.correction_suggestions,
    "curation_refresh": curation.curation_refresh,
    "code_list_ingest": studies.code_list_ingest,
    "trial_interventions": studies.trial_interventions,
    "all_trial_interventions": studies.all_trial_interventions,
    "compound_trial_evidence": studies.compound_trial_evidence,
    "study_key_values": studies.study_key_values,
    "latest_study_per_trial": studies.latest_study_per_trial,
    "study_fetch_errors": studies.study_fetch_errors,
    "code_list_coverage": studies.code_list_coverage,
    "trial_intervention_crosscheck": studies.trial_intervention_crosscheck,
    "catalog_ingest": reports.catalog_ingest,
    "catalog_row_quarantine": reports.catalog_row_quarantine,
    "candidate_view": reports.candidate_view,
    "candidate_page": reports.candidate_page,
    "candidate_search": reports.candidate_search,
    "candidate_html_rows": reports.candidate_html_rows,
    "citation_labels": reports.citation_labels,
    "provider_links": reports.provider_links,
    "affinity_measurements": reports.affinity_measurements,
    "registry_snapshot_merge": incremental.registry_snapshot_merge,
    "candidate_table_merge": incremental.candidate_table_merge,
    "candidate_table_merge_log": incremental.candidate_table_merge_log,
    "unlisted_compound_trials": missed_links.unlisted_compound_trials,
    "record_alias_proposals": missed_links.record_alias_proposals,
    "candidate_bibliography": catalog_reports.candidate_bibliography,
    "catalog_consolidation": catalog_reports.catalog_consolidation,
    "compound_profiles": catalog_reports.compound_profiles,
    "target_trial_landscape": catalog_reports.target_trial_landscape,
    "stored_candidate_page": stored_view.stored_candidate_page,
    "stored_candidate_search": stored_view.stored_candidate_search,
    "publish_data_files": publishing.publish_data_files,
    "raw_file_load": raw_load.raw_file_load,
    "approx_distinct_drugs_by_snapshot": sketches.approx_distinct_drugs_by_snapshot,
    "approx_top_drugs": sketches.approx_top_drugs,
    "near_duplicate_trials": sketches.near_duplicate_trials,
    "registry_feed_stream": streams.registry_feed_stream,
    "mention_count_stream": streams.mention_count_stream,
    "study_docs_stream": streams.study_docs_stream,
    "cid_reply_stream": streams.cid_reply_stream,
    "trial_evidence_stream": streams.trial_evidence_stream,
    "non_drug_token_classifier": learning.non_drug_token_classifier,
    "compound_name_matcher": learning.compound_name_matcher,
    "ignore_reason_predictor": learning.ignore_reason_predictor,
}
