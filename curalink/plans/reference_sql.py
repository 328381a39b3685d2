"""Reference SQL for DuckDB over the same tables (registered as views under
their table names). Each constant states in plain SQL what one job returns;
the tests run both engines at a small scale and compare the rows.

The registry and catalog stages are shared common table expressions, so each
query's SQL is self-contained: WITH <stages> SELECT ...
"""

from __future__ import annotations

from curalink.functions.encoding import CP1252_FROM, CP1252_TO
from curalink.functions.text import MISSING_MARKERS
from curalink.sources.catalog import CATALOG_COLUMNS, LIST_COLUMNS

_NA = "(" + ", ".join(["''"] + [f"'{m}'" for m in MISSING_MARKERS]) + ")"
# windows-1252 characters of the bytes 0x80-0x9F it defines, keyed by byte value.
_CP1252 = "MAP {" + ", ".join(f"{ord(a)}: chr({ord(b)})" for a, b in zip(CP1252_FROM, CP1252_TO)) + "}"
# Unicode whitespace for RE2, whose \s is ASCII-only.
_WS = r"[\s\v\x{85}\pZ]"
_ANCHOR = r"""'^<a href="([^"]*)">([^<]*)</a>'"""
_FIELD = r"""',("(?:[^"]|"")*"|[^,]*)'"""
_UNQUOTE = """lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END"""

REGISTRY_STAGES = f"""
reg_distinct AS (
  SELECT feed_file, line_no, any_value(line) AS line, any_value(snapshot_date) AS snapshot_date
  FROM trial_feed_lines GROUP BY feed_file, line_no
),
reg_hex AS (SELECT *, hex(line) AS h, octet_length(line) AS n FROM reg_distinct),
reg_bytes AS (
  SELECT feed_file, line_no, snapshot_date,
         list_transform(range(0, n), lambda i: ('0x' || substr(h, 2 * i + 1, 2))::INTEGER) AS b
  FROM reg_hex
),
reg_flags AS (
  SELECT feed_file, bool_or(list_has_any(b, [129, 141, 143, 144, 157])) AS latin1
  FROM reg_bytes GROUP BY feed_file
),
reg_text AS (
  SELECT r.feed_file, r.line_no, r.snapshot_date,
         replace(array_to_string(list_transform(r.b, lambda x: CASE WHEN x BETWEEN 128 AND 159 AND NOT f.latin1
                                                               THEN {_CP1252}[x] ELSE chr(x) END), ''),
                 chr(13), '') AS text
  FROM reg_bytes r JOIN reg_flags f USING (feed_file)
),
reg_fields AS (
  SELECT feed_file, line_no, snapshot_date, text,
         list_transform(string_split(text, chr(9)), lambda f: CASE WHEN f IN {_NA} THEN NULL ELSE f END) AS fl
  FROM reg_text WHERE line_no <> 1 AND text <> ''
),
registry AS (
  SELECT feed_file, line_no, snapshot_date,
         fl[1] AS "ID", fl[2] AS "Title", fl[3] AS "Drugs", fl[4] AS "Type",
         CASE fl[5] WHEN 'Y' THEN true WHEN 'N' THEN false END AS "Ctl",
         CASE fl[6] WHEN 'Y' THEN true WHEN 'N' THEN false END AS "MA",
         CASE WHEN regexp_matches(fl[1], {_ANCHOR}) THEN regexp_extract(fl[1], {_ANCHOR}, 2) ELSE fl[1] END AS trial_id,
         CASE WHEN regexp_matches(fl[1], {_ANCHOR}) THEN regexp_extract(fl[1], {_ANCHOR}, 1) END AS trial_url
  FROM reg_fields
),
current_registry AS (
  SELECT * FROM registry WHERE snapshot_date = (SELECT max(snapshot_date) FROM trial_feed_lines)
)"""


def _mention_stages(source: str, prefix: str) -> str:
    return f"""
{prefix}tokens AS (
  SELECT feed_file, line_no, snapshot_date, trial_id, "ID", "Type", unnest(toks) AS token,
         unnest(range(len(toks)))::INTEGER AS pos
  FROM (SELECT *, regexp_split_to_array("Drugs", ',{_WS}*') AS toks FROM {source} WHERE "Drugs" IS NOT NULL)
),
{prefix}fixed AS (
  SELECT t.*, coalesce(s."right", t.token) AS drug
  FROM {prefix}tokens t LEFT JOIN spelling_fixes s ON t.token = s.wrong
),
{prefix}mentions AS (
  SELECT feed_file, line_no, pos, trial_id, "ID", "Type", drug, snapshot_date
  FROM {prefix}fixed WHERE NOT starts_with(drug, 'ND:')
),
{prefix}resolved AS (
  SELECT m.*, s.compound_name FROM {prefix}mentions m LEFT JOIN compound_synonyms s ON lower(m.drug) = s.synonym
)"""


def _cell(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _catalog_column(name: str) -> str:
    cell = _cell(name)
    if name in LIST_COLUMNS:
        stripped = f"regexp_replace({cell}, '^{_WS}+|{_WS}+$', '', 'g')"
        return (
            f"CASE WHEN {cell} IS NULL THEN []::VARCHAR[] ELSE "
            f"list_filter(regexp_split_to_array({stripped}, ',{_WS}*'), lambda x: x <> '') END AS {name}"
        )
    return f"CASE WHEN {cell} IN {_NA} THEN NULL ELSE {cell} END AS {name}"


CATALOG_STAGES = f"""
cat_text AS (SELECT export_file, line_no, replace(line, chr(13), '') AS text FROM catalog_lines),
cat_kept AS (
  SELECT * FROM cat_text
  WHERE line_no > 3 AND contains(text, ',') AND split_part(text, ',', 2) <> ''
),
cat_header AS (
  SELECT export_file, arg_min(text, line_no) AS header_text, min(line_no) AS header_line
  FROM cat_kept GROUP BY export_file
),
cat_records AS (
  SELECT k.export_file, k.line_no,
         list_transform(regexp_extract_all(',' || k.text, {_FIELD}, 1), {_UNQUOTE}) AS fields,
         list_transform(list_transform(regexp_extract_all(',' || h.header_text, {_FIELD}, 1), {_UNQUOTE}),
                        lambda x: trim(regexp_replace(lower(x), '[^a-z0-9]+', '_', 'g'), '_')) AS names
  FROM cat_kept k JOIN cat_header h USING (export_file)
  WHERE k.line_no > h.header_line
),
catalog AS (
  SELECT export_file, line_no, {", ".join(_catalog_column(c) for c in CATALOG_COLUMNS)}
  FROM cat_records
),
compound_synonyms AS (
  SELECT compound_name, lower(name) AS synonym FROM (
    SELECT compound_name,
           unnest(list_distinct(list_concat(CASE WHEN compound_name IS NULL THEN []::VARCHAR[] ELSE [compound_name] END,
                                            clinical_name, other_names))) AS name
    FROM catalog)
)"""

LIST_STAGES = f"""
ign_rows AS (
  SELECT list_file, line_no,
         CASE WHEN string_split(line, chr(9))[1] IN {_NA} THEN NULL ELSE string_split(line, chr(9))[1] END AS "Drugs",
         CASE WHEN string_split(line, chr(9))[2] IN {_NA} THEN NULL ELSE string_split(line, chr(9))[2] END AS "Reason"
  FROM ignore_lines WHERE line_no <> 1 AND line <> ''
),
ignore_list AS (
  SELECT "Drugs", min({{'f': list_file, 'l': line_no, 'r': "Reason"}}).r AS "Reason"
  FROM ign_rows WHERE "Drugs" IS NOT NULL GROUP BY "Drugs"
),
cid_lookup AS (
  SELECT name_key,
         CASE WHEN d.s = 200 THEN list_filter(regexp_split_to_array(d.body, '{_WS}+'), lambda x: x <> '') ELSE []::VARCHAR[] END AS cids,
         d.s AS http_status, timezone('UTC', d.t) AS fetched_at
  FROM (SELECT lower(query_name) AS name_key,
               max({{'definite': http_status IN (200, 404), 't': fetched_at, 'id': reply_id, 's': http_status, 'body': body}}) AS d
        FROM cid_replies GROUP BY 1)
)"""

CURRENT_LINKING = f"WITH {REGISTRY_STAGES},{CATALOG_STAGES},{LIST_STAGES},{_mention_stages('current_registry', 'cur_')}"
ALL_LINKING = f"WITH {REGISTRY_STAGES},{CATALOG_STAGES},{LIST_STAGES},{_mention_stages('registry', 'all_')}"

REGISTRY_INGEST_SQL = f"""WITH {REGISTRY_STAGES}
SELECT feed_file, line_no, snapshot_date, "ID", "Title", "Drugs", "Type", "Ctl", "MA", trial_id, trial_url FROM registry"""

TRIALS_WITH_TEXT_SQL = f"""WITH {REGISTRY_STAGES}
SELECT feed_file, line_no, trial_id, "ID" FROM current_registry WHERE contains("ID", 'NCT0')"""

TRIALS_WITHOUT_URL_SQL = f"""WITH {REGISTRY_STAGES}
SELECT count(*) AS "rows", count(*) FILTER (WHERE trial_url IS NULL) AS missing_url,
       count(*) FILTER (WHERE trial_url IS NULL) > 0 AS any_missing
FROM current_registry"""

REGISTRY_PREVIEW_SQL = f"""WITH {REGISTRY_STAGES}
SELECT (row_number() OVER (ORDER BY feed_file, line_no) - 1)::INTEGER AS pos, feed_file, line_no, "ID", trial_id, trial_url
FROM current_registry ORDER BY feed_file, line_no LIMIT 5"""

TITLE_BYTES_HEX_SQL = f"""WITH {REGISTRY_STAGES}
SELECT feed_file, line_no, "Title", hex(encode("Title")) AS title_hex
FROM current_registry WHERE regexp_matches("Title", '[^\\x00-\\x7F]')"""

FEED_ENCODING_AUDIT_SQL = f"""WITH {REGISTRY_STAGES}
SELECT feed_file, count(*) AS lines,
       count(*) FILTER (WHERE list_has_any(b, range(128, 256))) AS non_ascii_lines,
       count(*) FILTER (WHERE try(decode(line)) IS NULL) AS invalid_utf8_lines,
       count(*) FILTER (WHERE list_has_any(b, [129, 141, 143, 144, 157])) AS undefined_lines,
       CASE WHEN count(*) FILTER (WHERE list_has_any(b, [129, 141, 143, 144, 157])) > 0
            THEN 'ISO-8859-1' ELSE 'windows-1252' END AS encoding
FROM reg_bytes JOIN reg_distinct USING (feed_file, line_no) GROUP BY feed_file"""

TRIAL_MENTIONS_SQL = f"""{CURRENT_LINKING}
SELECT feed_file, line_no, pos, trial_id, "ID", "Type", drug FROM cur_mentions"""

COMPOUND_SYNONYMS_SQL = f"""WITH {CATALOG_STAGES}
SELECT compound_name, synonym FROM compound_synonyms"""

RESOLVED_MENTIONS_SQL = f"""{CURRENT_LINKING}
SELECT feed_file, line_no, pos, trial_id, "ID", "Type", drug, compound_name FROM cur_resolved"""

CATALOG_INGEST_SQL = f"""WITH {CATALOG_STAGES}
SELECT * FROM catalog"""

UNRESOLVED_NAMES_SQL = f"""{CURRENT_LINKING}
SELECT drug, count(*) AS mentions, count(DISTINCT trial_id) AS trials
FROM cur_resolved WHERE compound_name IS NULL GROUP BY drug"""

REGISTRY_DRUG_COUNTS_SQL = f"""{CURRENT_LINKING}
SELECT drug, n, row_number() OVER (ORDER BY n DESC, drug) AS rank
FROM (SELECT drug, count(*) AS n FROM cur_resolved GROUP BY drug)"""

REGISTRY_TRIAL_TYPES_SQL = f"""{CURRENT_LINKING}
SELECT "Type", row_number() OVER (ORDER BY f) AS ord
FROM (SELECT "Type", min({{'a': feed_file, 'b': line_no, 'c': pos}}) AS f FROM cur_resolved
      WHERE "Type" IS NOT NULL GROUP BY "Type")"""

DRUG_CASE_COLLISIONS_SQL = f"""{CURRENT_LINKING}
SELECT lower_name, spellings, row_number() OVER (ORDER BY spellings DESC, lower_name) AS rank
FROM (SELECT lower(drug) AS lower_name, count(DISTINCT drug) AS spellings FROM cur_mentions GROUP BY 1)
WHERE spellings > 1"""

DRUG_SPELLING_VARIANTS_SQL = f"""{CURRENT_LINKING}
SELECT compound_name, drug, count(DISTINCT (feed_file, line_no, pos)) AS mentions,
       count(DISTINCT trial_id) AS trials, drug = compound_name AS exact_name
FROM cur_resolved WHERE compound_name IS NOT NULL GROUP BY compound_name, drug"""

COMPOUND_TYPE_BREAKDOWN_SQL = f"""{CURRENT_LINKING}
SELECT compound_name, "Type", count(DISTINCT trial_id) AS trials, count(*) AS mentions
FROM cur_resolved WHERE compound_name IS NOT NULL GROUP BY compound_name, "Type" """

COMPOUND_COOCCURRENCE_SQL = f"""{CURRENT_LINKING},
row_names AS (
  SELECT DISTINCT feed_file, line_no, trial_id, compound_name FROM cur_resolved
  WHERE compound_name IS NOT NULL AND trial_id IS NOT NULL
)
SELECT a.compound_name AS compound_a, b.compound_name AS compound_b, count(DISTINCT a.trial_id) AS trials
FROM row_names a JOIN row_names b
  ON a.feed_file = b.feed_file AND a.line_no = b.line_no AND a.compound_name < b.compound_name
GROUP BY 1, 2"""

COMPOUND_TRIAL_COUNTS_BY_SNAPSHOT_SQL = f"""{ALL_LINKING}
SELECT snapshot_date, compound_name, count(DISTINCT trial_id) AS trials
FROM all_resolved WHERE compound_name IS NOT NULL GROUP BY snapshot_date, compound_name"""

COMPOUND_FIRST_LISTED_SQL = f"""{ALL_LINKING},
per_snapshot AS (
  SELECT compound_name, snapshot_date, min(trial_id) AS trial FROM all_resolved
  WHERE compound_name IS NOT NULL GROUP BY 1, 2
),
firsts AS (
  SELECT compound_name, min({{'d': snapshot_date, 't': trial}}) AS f FROM per_snapshot GROUP BY 1
)
SELECT n.compound_name, f.f.d AS first_seen, f.f.t AS first_trial
FROM (SELECT DISTINCT compound_name FROM catalog WHERE compound_name IS NOT NULL) n
LEFT JOIN firsts f USING (compound_name)"""

MENTION_OUTCOMES_SQL = f"""{CURRENT_LINKING}
SELECT feed_file, line_no, pos, drug,
       CASE WHEN starts_with(drug, 'ND:') THEN 'non_drug'
            WHEN lower(drug) IN (SELECT synonym FROM compound_synonyms) THEN 'resolved'
            WHEN drug IN (SELECT "Drugs" FROM ignore_list) THEN 'ignored'
            ELSE 'missing' END AS outcome
FROM cur_fixed"""

CORRECTION_USAGE_SQL = f"""{CURRENT_LINKING}
SELECT s.wrong, s."right", count(t.token) AS hits, count(DISTINCT t.trial_id) AS trials
FROM spelling_fixes s LEFT JOIN cur_tokens t ON t.token = s.wrong GROUP BY s.wrong, s."right" """

SHARED_ALIASES_SQL = f"""WITH {CATALOG_STAGES}
SELECT synonym, list_sort(list(DISTINCT compound_name)) AS compounds, count(DISTINCT compound_name) AS n
FROM compound_synonyms WHERE compound_name IS NOT NULL GROUP BY synonym HAVING count(DISTINCT compound_name) >= 2"""

_CANDIDATE_SELECT = f"""
SELECT c.export_file, c.line_no, c.compound_name,
       array_to_string(c.clinical_name, ', ') AS clinical_name, array_to_string(c.other_names, ', ') AS other_names,
       concat_ws(', ', CASE WHEN t.trials_html IS NOT NULL THEN 'Covid trial' END, c.drug_status) AS drug_status,
       {", ".join("c." + x for x in CATALOG_COLUMNS if x not in ("page", "compound_name", "clinical_name", "other_names", "drug_status"))},
       t.trials_html
FROM catalog c LEFT JOIN trials t ON c.compound_name = t.key"""

CANDIDATE_TABLE_SQL = f"""{CURRENT_LINKING},
trials AS (
  SELECT drug AS key, string_agg("ID", ', ' ORDER BY feed_file, line_no, pos, compound_name) AS trials_html
  FROM cur_resolved WHERE "ID" IS NOT NULL GROUP BY drug
){_CANDIDATE_SELECT}"""

CANDIDATE_TABLE_BY_SYNONYM_SQL = f"""{CURRENT_LINKING},
firsts AS (
  SELECT compound_name, "ID", min({{'f': feed_file, 'l': line_no, 'p': pos}}) AS o FROM cur_resolved
  WHERE compound_name IS NOT NULL AND "ID" IS NOT NULL GROUP BY 1, 2
),
trials AS (
  SELECT compound_name AS key, string_agg("ID", ', ' ORDER BY o) AS trials_html FROM firsts GROUP BY 1
){_CANDIDATE_SELECT}"""

IGNORE_LIST_INGEST_SQL = f"""WITH {LIST_STAGES}
SELECT "Drugs", "Reason" FROM ignore_list"""

CID_LOOKUP_TABLE_SQL = f"""WITH {LIST_STAGES}
SELECT name_key, cids, http_status, fetched_at FROM cid_lookup"""

_MISSING = """
missing AS (
  SELECT DISTINCT drug AS "Drugs" FROM cur_resolved
  WHERE compound_name IS NULL AND drug NOT IN (SELECT "Drugs" FROM ignore_list)
),
missing_report AS (
  SELECT m."Drugs", coalesce(array_to_string(l.cids, ','), '') AS "Pubchem",
         row_number() OVER (ORDER BY m."Drugs") AS rank
  FROM missing m LEFT JOIN cid_lookup l ON lower(m."Drugs") = l.name_key
)"""

MISSING_COMPOUNDS_SQL = f"""{CURRENT_LINKING},{_MISSING}
SELECT "Drugs", "Pubchem", rank FROM missing_report"""

LOOKUP_RETRY_QUEUE_SQL = f"""{CURRENT_LINKING},{_MISSING},
replies AS (
  SELECT lower(query_name) AS k, count(*) FILTER (WHERE http_status IN (200, 404)) AS definite,
         max(fetched_at) AS last_attempt
  FROM cid_replies GROUP BY 1
)
SELECT m."Drugs", CASE WHEN r.k IS NULL THEN 'no_reply' ELSE 'outage_only' END AS reason,
       timezone('UTC', r.last_attempt) AS last_attempt
FROM missing m LEFT JOIN replies r ON lower(m."Drugs") = r.k
WHERE r.k IS NULL OR r.definite = 0"""

IGNORE_LIST_PROPOSALS_SQL = f"""{CURRENT_LINKING},{_MISSING},
candidates AS (
  SELECT "Drugs", {{'src': 0, 'f': NULL::VARCHAR, 'l': NULL::BIGINT, 'p': NULL::INTEGER, 'reason': "Reason",
                   'source': 'existing'}} AS o
  FROM ignore_list
  UNION ALL
  SELECT r."Drugs", {{'src': 1, 'f': m.feed_file, 'l': m.line_no, 'p': m.pos, 'reason': m."Type", 'source': 'proposed'}}
  FROM missing_report r JOIN cur_mentions m ON m.drug = r."Drugs"
  WHERE r."Pubchem" = '' AND m."Type" IS DISTINCT FROM 'Drug Repurposing'
)
SELECT "Drugs", min(o).reason AS "Reason", min(o).source AS source FROM candidates GROUP BY "Drugs" """

CATALOG_CID_CHECK_SQL = f"""WITH {CATALOG_STAGES},{LIST_STAGES}
SELECT c.export_file, c.line_no, c.compound_name, c.pubchem, coalesce(l.cids, []::VARCHAR[]) AS lookup_cids,
       CASE WHEN len(coalesce(l.cids, []::VARCHAR[])) = 0 THEN 'unknown'
            WHEN list_contains(l.cids, c.pubchem) THEN 'agrees' ELSE 'differs' END AS status
FROM catalog c LEFT JOIN cid_lookup l ON lower(c.compound_name) = l.name_key
WHERE c.pubchem IS NOT NULL"""

CODE_LIST_INGEST_SQL = f"""
SELECT list_file, line_no, t AS trial_code FROM (
  SELECT list_file, line_no,
         list_transform(regexp_extract_all(',' || line, {_FIELD}, 1), {_UNQUOTE})[1] AS t
  FROM code_list_lines WHERE line <> '')
WHERE contains(t, 'NCT0')"""

LATEST_STUDY_PER_TRIAL_SQL = """
SELECT trial_id, max({'t': fetched_at, 'r': response_id, 's': http_status}).r AS response_id,
       max({'t': fetched_at, 'r': response_id, 's': http_status}).s AS http_status,
       timezone('UTC', min(fetched_at)) AS first_fetched_at, count(*) AS responses
FROM study_docs GROUP BY trial_id"""

PROVIDER_LINKS_SQL = f"""WITH {CATALOG_STAGES}
SELECT export_file, line_no,
       CASE WHEN contains(biochemical_provider, 'zinc.example.org')
              THEN '<a href="' || biochemical_provider || '">ZINC Vendors</a>'
            WHEN biochemical_provider IS NOT NULL THEN 'provider:' || biochemical_provider
            ELSE '<a href="https://pubchem.ncbi.nlm.nih.gov/compound/' || coalesce(pubchem, '')
                 || '#section=Chemical-Vendors">Pubchem Vendors</a>' END AS link
FROM catalog"""

_SPLIT_TRAILING = """CASE WHEN regexp_replace({c}, '({sep})+$', '') IS NULL OR regexp_replace({c}, '({sep})+$', '') = ''
     THEN []::VARCHAR[] ELSE string_split(regexp_replace({c}, '({sep})+$', ''), '{lit}') END"""

AFFINITY_MEASUREMENTS_SQL = f"""WITH {CATALOG_STAGES},
items AS (
  SELECT export_file, line_no,
         {_SPLIT_TRAILING.format(c="affinity_type", sep=", ", lit=", ")} AS types,
         {_SPLIT_TRAILING.format(c="affinity_nm", sep=", ", lit=", ")} AS vals
  FROM catalog
)
SELECT export_file, line_no, pos::INTEGER AS pos, coalesce(types[pos + 1], types[1]) AS affinity_type,
       vals[pos + 1] AS value_text,
       CASE WHEN regexp_matches(vals[pos + 1], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN vals[pos + 1]::DOUBLE END AS value_nm
FROM (SELECT *, unnest(range(len(vals))) AS pos FROM items)"""

CITATION_LABELS_SQL = f"""WITH {CATALOG_STAGES},
items AS (
  SELECT export_file, line_no,
         {_SPLIT_TRAILING.format(c="replace(\"references\", ', ', ',')", sep=",", lit=",")} AS refs
  FROM catalog WHERE "references" IS NOT NULL
)
SELECT export_file, line_no, pos::INTEGER AS pos,
       '[' || CASE WHEN pos < 26 THEN chr(97 + pos::INTEGER) ELSE '' END || ']' AS label,
       CASE WHEN contains(refs[pos + 1], 'PMID:') THEN lower(refs[pos + 1]) ELSE refs[pos + 1] END AS key
FROM (SELECT *, unnest(range(len(refs))) AS pos FROM items)"""

REGISTRY_TRIAL_HISTORY_SQL = f"""WITH {REGISTRY_STAGES},
vals AS (
  SELECT snapshot_date, trial_id,
         max_by({{'ID': "ID", 'Title': "Title", 'Drugs': "Drugs", 'Type': "Type", 'Ctl': "Ctl", 'MA': "MA"}},
                {{'f': feed_file, 'l': line_no}}) AS v
  FROM registry WHERE trial_id IS NOT NULL GROUP BY 1, 2
),
dates AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
          FROM (SELECT DISTINCT snapshot_date FROM vals)),
marked AS (
  SELECT v.*, d.next_date,
         lag(v.v) OVER w AS prev_v, lag(d.next_date) OVER w AS prev_next
  FROM vals v JOIN dates d USING (snapshot_date)
  WINDOW w AS (PARTITION BY trial_id ORDER BY snapshot_date)
),
runs AS (
  SELECT *, sum(CASE WHEN prev_v IS NULL OR prev_v IS DISTINCT FROM v OR prev_next IS DISTINCT FROM snapshot_date
                     THEN 1 ELSE 0 END) OVER (PARTITION BY trial_id ORDER BY snapshot_date) AS run
  FROM marked
)
SELECT trial_id, min(snapshot_date) AS valid_from, arg_max_null(next_date, snapshot_date) AS valid_to,
       first(v.ID) AS "ID", first(v.Title) AS "Title", first(v.Drugs) AS "Drugs", first(v.Type) AS "Type",
       first(v.Ctl) AS "Ctl", first(v.MA) AS "MA"
FROM runs GROUP BY trial_id, run"""


REGISTRY_SNAPSHOT_MERGE_SQL = f"""WITH {REGISTRY_STAGES},
per_trial AS (
  SELECT trial_id,
         max_by({{'ID': "ID", 'Title': "Title", 'Drugs': "Drugs", 'Type': "Type", 'Ctl': "Ctl", 'MA': "MA",
                  'url': trial_url}}, {{'d': snapshot_date, 'f': feed_file, 'l': line_no}}) AS v,
         min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
  FROM registry WHERE trial_id IS NOT NULL GROUP BY trial_id
)
SELECT trial_id, v.ID AS "ID", v.Title AS "Title", v.Drugs AS "Drugs", v.Type AS "Type", v.Ctl AS "Ctl", v.MA AS "MA",
       v.url AS trial_url, first_seen, last_seen, last_seen = (SELECT max(last_seen) FROM per_trial) AS active
FROM per_trial"""

EMPTY_REGISTRY_COLUMNS_SQL = f"""WITH {REGISTRY_STAGES},
parsed AS (
  SELECT t.feed_file, t.line_no, t.text,
         list_transform(string_split(t.text, chr(9)), lambda f: CASE WHEN f IN {_NA} THEN NULL ELSE f END) AS fl
  FROM reg_text t
),
cells AS (
  SELECT feed_file, line_no, text, fl,
         unnest(['ID', 'Title', 'Drugs', 'Type', 'Ctl', 'MA', 'Notes']) AS column_name, unnest(range(1, 8)) AS i
  FROM parsed
),
filled AS (
  SELECT feed_file, column_name,
         count(*) FILTER (WHERE line_no <> 1 AND text <> '' AND CASE WHEN i IN (5, 6) THEN fl[i] IN ('Y', 'N')
                                                            ELSE fl[i] IS NOT NULL END) AS non_null
  FROM cells GROUP BY feed_file, column_name
)
SELECT feed_file, column_name, non_null, non_null = 0 AS dropped FROM filled"""

REGISTRY_ROW_QUARANTINE_SQL = f"""WITH {REGISTRY_STAGES},
rows AS (
  SELECT f.feed_file, f.line_no, f.text, f.fl, r."ID", r."Drugs", r.trial_url,
         min(f.line_no) OVER (PARTITION BY f.feed_file, f.text) AS first_line
  FROM reg_fields f JOIN registry r USING (feed_file, line_no)
),
reasons AS (
  SELECT feed_file, line_no, unnest(list_filter([
    CASE WHEN len(fl) < 7 THEN 'short_line' END,
    CASE WHEN "ID" IS NULL THEN 'no_trial_id' END,
    CASE WHEN "ID" IS NOT NULL AND trial_url IS NULL THEN 'no_url' END,
    CASE WHEN (fl[5] IS NOT NULL AND fl[5] NOT IN ('Y', 'N')) OR (fl[6] IS NOT NULL AND fl[6] NOT IN ('Y', 'N'))
         THEN 'bad_flag' END,
    CASE WHEN "Drugs" IS NULL THEN 'no_drugs' END,
    CASE WHEN line_no > first_line THEN 'repeated_line' END], lambda x: x IS NOT NULL)) AS reason
  FROM rows
)
SELECT feed_file, line_no, reason FROM reasons"""

REGISTRY_SNAPSHOT_DIFF_SQL = f"""WITH {REGISTRY_STAGES},
vals AS (
  SELECT snapshot_date, trial_id,
         max_by({{'ID': "ID", 'Title': "Title", 'Drugs': "Drugs", 'Type': "Type", 'Ctl': "Ctl", 'MA': "MA"}},
                {{'f': feed_file, 'l': line_no}}) AS v
  FROM registry WHERE trial_id IS NOT NULL GROUP BY 1, 2
),
steps AS (
  SELECT snapshot_date AS from_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS to_date
  FROM (SELECT DISTINCT snapshot_date FROM vals)
),
old AS (SELECT s.from_date, s.to_date, v.trial_id, v.v FROM vals v JOIN steps s ON v.snapshot_date = s.from_date
        WHERE s.to_date IS NOT NULL),
new AS (SELECT s.from_date, s.to_date, v.trial_id, v.v FROM vals v JOIN steps s ON v.snapshot_date = s.to_date),
both_sides AS (
  SELECT coalesce(o.from_date, n.from_date) AS from_date, coalesce(o.to_date, n.to_date) AS to_date,
         coalesce(o.trial_id, n.trial_id) AS trial_id, o.v AS ov, n.v AS nv
  FROM old o FULL OUTER JOIN new n ON o.from_date = n.from_date AND o.to_date = n.to_date AND o.trial_id = n.trial_id
),
changes AS (
  SELECT *, list_filter([
      CASE WHEN ov.ID IS DISTINCT FROM nv.ID THEN 'ID' END,
      CASE WHEN ov.Title IS DISTINCT FROM nv.Title THEN 'Title' END,
      CASE WHEN ov.Drugs IS DISTINCT FROM nv.Drugs THEN 'Drugs' END,
      CASE WHEN ov.Type IS DISTINCT FROM nv.Type THEN 'Type' END,
      CASE WHEN ov.Ctl IS DISTINCT FROM nv.Ctl THEN 'Ctl' END,
      CASE WHEN ov.MA IS DISTINCT FROM nv.MA THEN 'MA' END], lambda x: x IS NOT NULL) AS cols
  FROM both_sides
)
SELECT from_date, to_date, trial_id,
       CASE WHEN ov IS NULL THEN 'added' WHEN nv IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN ov IS NULL OR nv IS NULL THEN []::VARCHAR[] ELSE cols END AS changed_columns
FROM changes WHERE ov IS NULL OR nv IS NULL OR len(cols) > 0"""

TOP_CASE_GROUP_COUNTS_SQL = f"""{CURRENT_LINKING},
tops AS (
  SELECT lower(drug) AS lower_name, count(DISTINCT drug) AS spellings FROM cur_mentions GROUP BY 1
  HAVING count(DISTINCT drug) > 1 ORDER BY spellings DESC, lower_name LIMIT 1
),
rows AS (
  SELECT f.drug, r."ID", r."Title", r."Type", r."Ctl", r."MA", r.trial_url
  FROM cur_fixed f JOIN current_registry r USING (feed_file, line_no)
  WHERE NOT starts_with(f.drug, 'ND:') AND lower(f.drug) IN (SELECT lower_name FROM tops)
)
SELECT drug, count(*) AS "rows", count("ID") AS "ID", count("Title") AS "Title", count("Type") AS "Type",
       count("Ctl") AS "Ctl", count("MA") AS "MA", count(trial_url) AS trial_url
FROM rows GROUP BY drug"""

CATALOG_ROW_QUARANTINE_SQL = f"""WITH {CATALOG_STAGES},
rows AS (
  SELECT c.*, len(r.fields) AS field_count, len(r.names) AS header_count,
         count(*) OVER (PARTITION BY lower(c.compound_name)) AS same_name
  FROM catalog c JOIN cat_records r USING (export_file, line_no)
)
SELECT export_file, line_no, reason FROM (
  SELECT export_file, line_no, unnest(list_filter([
    CASE WHEN compound_name IS NULL THEN 'no_name' END,
    CASE WHEN compound_name IS NOT NULL AND same_name > 1 THEN 'duplicate_name' END,
    CASE WHEN field_count <> header_count THEN 'field_count' END,
    CASE WHEN pubchem IS NOT NULL AND NOT regexp_full_match(pubchem, '[0-9]+') THEN 'bad_pubchem' END],
    lambda x: x IS NOT NULL)) AS reason
  FROM rows)"""

CORRECTION_SUGGESTIONS_SQL = f"""{CURRENT_LINKING},{_MISSING}
SELECT DISTINCT r."Drugs", s.compound_name, s.synonym, levenshtein(lower(r."Drugs"), s.synonym)::INTEGER AS distance
FROM missing_report r, compound_synonyms s
WHERE r."Drugs" <> '' AND levenshtein(lower(r."Drugs"), s.synonym) BETWEEN 1 AND 2"""

_MISSING_FOR = """
{p}registry AS (
  SELECT * FROM registry WHERE snapshot_date = (
    SELECT snapshot_date FROM (SELECT DISTINCT snapshot_date FROM trial_feed_lines) ORDER BY snapshot_date DESC
    LIMIT 1 OFFSET {offset})
),
{p}tok AS (
  SELECT unnest(regexp_split_to_array("Drugs", ',{ws}*')) AS token FROM {p}registry WHERE "Drugs" IS NOT NULL
),
{p}names AS (
  SELECT DISTINCT coalesce(s."right", t.token) AS "Drugs" FROM {p}tok t LEFT JOIN spelling_fixes s ON t.token = s.wrong
  WHERE NOT starts_with(coalesce(s."right", t.token), 'ND:')
    AND lower(coalesce(s."right", t.token)) NOT IN (SELECT synonym FROM compound_synonyms)
    AND coalesce(s."right", t.token) NOT IN (SELECT "Drugs" FROM ignore_list)
)"""

MISSING_QUEUE_DELTA_SQL = f"""WITH {REGISTRY_STAGES},{CATALOG_STAGES},{LIST_STAGES},
{_MISSING_FOR.format(p="n_", offset=0, ws=_WS)},
{_MISSING_FOR.format(p="o_", offset=1, ws=_WS)}
SELECT coalesce(n."Drugs", o."Drugs") AS "Drugs", CASE WHEN n."Drugs" IS NOT NULL THEN 'new' ELSE 'gone' END AS change
FROM n_names n FULL OUTER JOIN o_names o ON n."Drugs" = o."Drugs"
WHERE n."Drugs" IS NULL OR o."Drugs" IS NULL"""

_CANDIDATE_VIEW_ROWS = f"""
cands AS ({_CANDIDATE_SELECT.replace("SELECT c.export_file", "SELECT c.export_file", 1)}),
view AS (
  SELECT export_file, line_no, compound_name AS chemical_name,
         CASE WHEN pubchem <> '' THEN 'https://pubchem.ncbi.nlm.nih.gov/image/imgsrv.fcgi?cid=' || pubchem END AS structure_url,
         CASE WHEN clinical_name IS NULL OR clinical_name IN ('', '-') THEN compound_name ELSE clinical_name END AS clinical_name,
         clinical_provider, drug_status, pubchem AS identifier,
         CASE WHEN pubchem <> '' THEN 'https://pubchem.ncbi.nlm.nih.gov/compound/' || pubchem END AS identifier_url,
         other_names AS other_clinical_names, human_target, viral_bait, mechanism, trials_html AS covid_trials,
         affinity_type, affinity_nm
  FROM cands
)"""

CANDIDATE_PAGE_SQL = f"""{CURRENT_LINKING},
trials AS (
  SELECT drug AS key, string_agg("ID", ', ' ORDER BY feed_file, line_no, pos, compound_name) AS trials_html
  FROM cur_resolved WHERE "ID" IS NOT NULL GROUP BY drug
),{_CANDIDATE_VIEW_ROWS}
SELECT (row_number() OVER (ORDER BY lower(drug_status) NULLS LAST, export_file, line_no) - 1)::INTEGER AS pos,
       export_file, line_no, chemical_name, drug_status
FROM view ORDER BY lower(drug_status) NULLS LAST, export_file, line_no LIMIT 25"""

CODE_LIST_COVERAGE_SQL = f"""WITH {REGISTRY_STAGES},
codes AS ({CODE_LIST_INGEST_SQL})
SELECT c.trial_code,
       (SELECT count(*) FROM study_docs d WHERE d.trial_id = c.trial_code) AS responses,
       coalesce((SELECT bool_or(d.http_status = 200 AND json_valid(d.body)) FROM study_docs d
                 WHERE d.trial_id = c.trial_code), false) AS usable,
       c.trial_code IN (SELECT trial_id FROM current_registry WHERE trial_id IS NOT NULL) AS in_registry
FROM (SELECT DISTINCT trial_code FROM codes) c"""


_AFFINITY = (
    "array_to_string(list_transform(range(len(vals)), lambda i: "
    "replace(replace(replace(coalesce(types[i + 1], types[1], ''), '50', '<sub>50</sub>'), 'Ki', 'K<sub>i</sub>'), "
    "'KD', 'K<sub>D</sub>') || ' = ' || vals[i + 1]), '<br/>')"
)

_TRIALS_BY_DRUG = """
trials AS (
  SELECT drug AS key, string_agg("ID", ', ' ORDER BY feed_file, line_no, pos, compound_name) AS trials_html
  FROM cur_resolved WHERE "ID" IS NOT NULL GROUP BY drug
),"""

CANDIDATE_VIEW_SQL = f"""{CURRENT_LINKING},{_TRIALS_BY_DRUG}{_CANDIDATE_VIEW_ROWS},
lists AS (
  SELECT v.*,
         {_SPLIT_TRAILING.format(c="v.affinity_type", sep=", ", lit=", ")} AS types,
         {_SPLIT_TRAILING.format(c="v.affinity_nm", sep=", ", lit=", ")} AS vals,
         {_SPLIT_TRAILING.format(c='replace(c."references", \', \', \',\')', sep=",", lit=",")} AS refs
  FROM view v JOIN cands c USING (export_file, line_no)
)
SELECT export_file, line_no, chemical_name, structure_url, clinical_name, clinical_provider, drug_status, identifier,
       identifier_url, other_clinical_names, {_AFFINITY} AS affinity, human_target, viral_bait, mechanism, covid_trials,
       list_transform(refs, lambda x: {{'label': x, 'key': CASE WHEN contains(x, 'PMID:') THEN lower(x) ELSE x END}})
         AS "references"
FROM lists"""

CANDIDATE_SEARCH_SQL = f"""{CURRENT_LINKING},{_TRIALS_BY_DRUG}{_CANDIDATE_VIEW_ROWS},
lists AS (
  SELECT v.*, {_SPLIT_TRAILING.format(c="v.affinity_type", sep=", ", lit=", ")} AS types,
         {_SPLIT_TRAILING.format(c="v.affinity_nm", sep=", ", lit=", ")} AS vals
  FROM view v
),
texts AS (
  SELECT export_file, line_no, chemical_name,
         lower(concat_ws(' ', chemical_name, structure_url, clinical_name, clinical_provider, drug_status, identifier,
                         identifier_url, other_clinical_names, {_AFFINITY}, human_target, viral_bait, mechanism,
                         covid_trials)) AS t
  FROM lists
)
SELECT export_file, line_no, chemical_name FROM texts WHERE contains(t, 'covid') AND contains(t, 'approved')"""

_HTML_COLUMNS = ["export_file", "line_no", *[x for x in CATALOG_COLUMNS if x != "page"], "trials_html"]
_ESC = ("replace(replace(replace(replace(replace(coalesce(CAST({c} AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), "
        "'>', '&gt;'), '\"', '&quot;'), chr(39), '&#39;')")
_HEADER_HTML = "'<tr>" + "".join(f"<th>{c}</th>" for c in _HTML_COLUMNS) + "</tr>'"
_ROW_HTML = "'<tr>' || " + " || ".join(
    "'<td>' || " + (_ESC.format(c=f'"{c}"') if c != "trials_html" else "coalesce(trials_html, '')") + " || '</td>'"
    for c in _HTML_COLUMNS
) + " || '</tr>'"

CANDIDATE_HTML_ROWS_SQL = f"""{CURRENT_LINKING},{_TRIALS_BY_DRUG}
cands AS ({_CANDIDATE_SELECT})
SELECT NULL::VARCHAR AS export_file, 0::BIGINT AS line_no, {_HEADER_HTML} AS html
UNION ALL
SELECT export_file, line_no, {_ROW_HTML} AS html FROM cands"""

_CELL_BYTES = "from_hex(array_to_string(list_transform(string_split(c, ''), lambda ch: printf('%02X', ord(ch))), ''))"

REGISTRY_COLUMN_ENCODINGS_SQL = f"""WITH {REGISTRY_STAGES},
latin AS (
  SELECT feed_file, line_no,
         string_split(trim(array_to_string(list_transform(b, lambda x: chr(x)), ''), chr(13)), chr(9)) AS cells
  FROM reg_bytes
),
kept AS (SELECT * FROM latin WHERE len(cells) >= 2),
valid AS (
  SELECT feed_file, line_no,
         list_transform(cells, lambda c: CASE WHEN c = '' THEN true ELSE try(decode({_CELL_BYTES})) IS NOT NULL END) AS ok,
         list_transform(cells, lambda c: CASE WHEN c = '' THEN '' ELSE try(decode({_CELL_BYTES})) END) AS txt
  FROM kept
),
heads AS (SELECT feed_file, min(line_no) AS header_line FROM valid GROUP BY feed_file),
names AS (
  SELECT v.feed_file, unnest(v.txt) AS column_name, unnest(range(len(v.txt))) AS pos
  FROM valid v JOIN heads h ON v.feed_file = h.feed_file AND v.line_no = h.header_line
),
body AS (
  SELECT v.feed_file, unnest(v.ok) AS ok, unnest(range(len(v.ok))) AS pos
  FROM valid v JOIN heads h ON v.feed_file = h.feed_file AND v.line_no > h.header_line
),
counts AS (SELECT feed_file, pos, count(*) AS cells, count(*) FILTER (WHERE NOT ok) AS invalid_cells FROM body GROUP BY 1, 2)
SELECT coalesce(n.feed_file, c.feed_file) AS feed_file, n.column_name, coalesce(sum(c.cells), 0)::BIGINT AS cells,
       coalesce(sum(c.invalid_cells), 0)::BIGINT AS invalid_cells, coalesce(sum(c.invalid_cells), 0) = 0 AS utf8
FROM names n FULL JOIN counts c ON n.feed_file = c.feed_file AND n.pos = c.pos GROUP BY 1, 2"""


ALIAS_GROUPS_SQL = f"""WITH RECURSIVE {CATALOG_STAGES.lstrip()},
nodes AS (SELECT DISTINCT compound_name AS node FROM compound_synonyms WHERE compound_name IS NOT NULL),
edges AS (
  SELECT DISTINCT a.compound_name AS src, b.compound_name AS dst
  FROM compound_synonyms a JOIN compound_synonyms b ON a.synonym = b.synonym
  WHERE a.compound_name IS NOT NULL AND b.compound_name IS NOT NULL AND a.compound_name <> b.compound_name
),
reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON r.node = e.src
),
labels AS (SELECT node, min(comp) AS group_id FROM reach GROUP BY node)
SELECT node AS compound_name, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM labels"""

APPROX_TOP_DRUGS_SQL = f"""{CURRENT_LINKING}
SELECT lower(drug) AS drug_key, count(*)::DOUBLE AS mentions FROM cur_mentions GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM cur_mentions)"""


STUDY_FETCH_ERRORS_SQL = r"""
SELECT response_id, trial_id,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT json_valid(body) THEN 'bad_json'
            ELSE 'no_interventions' END AS reason
FROM study_docs
WHERE http_status <> 200 OR NOT json_valid(body)
   OR NOT regexp_matches(body, '(^|[^\\])"InterventionType"\s*:')"""


NEAR_DUPLICATE_TRIALS_SQL = f"""WITH {REGISTRY_STAGES},
latest AS (
  SELECT trial_id, max_by("Title", {{'f': feed_file, 'l': line_no}}) AS title
  FROM current_registry WHERE trial_id IS NOT NULL GROUP BY trial_id
),
words AS (
  SELECT trial_id, list_filter(regexp_split_to_array(lower(title), '{_WS}+'), lambda w: w <> '') AS w FROM latest
),
shingles AS (
  SELECT trial_id,
         list_distinct(CASE WHEN len(w) >= 3
                            THEN list_transform(range(1, len(w) - 1), lambda i: array_to_string(w[i:i + 2], ' '))
                            ELSE [array_to_string(w, ' ')] END) AS sh
  FROM words WHERE len(w) > 0
)
SELECT a.trial_id AS trial_a, b.trial_id AS trial_b,
       len(list_intersect(a.sh, b.sh)) / len(list_distinct(list_concat(a.sh, b.sh))) AS jaccard
FROM shingles a JOIN shingles b ON a.trial_id < b.trial_id
WHERE len(list_intersect(a.sh, b.sh)) / len(list_distinct(list_concat(a.sh, b.sh))) >= 0.9"""

# Query name to reference SQL.
ALIAS_CONFLICT_RESOLUTION_SQL = f"""{CURRENT_LINKING},
trials_of AS (
  SELECT compound_name, count(DISTINCT trial_id) AS n FROM cur_resolved WHERE compound_name IS NOT NULL GROUP BY 1
),
claims AS (
  SELECT s.synonym, s.compound_name, coalesce(t.n, 0) AS n,
         row_number() OVER (PARTITION BY s.synonym ORDER BY coalesce(t.n, 0) DESC, s.compound_name) AS place
  FROM (SELECT DISTINCT synonym, compound_name FROM compound_synonyms WHERE compound_name IS NOT NULL) s
  LEFT JOIN trials_of t USING (compound_name)
)
SELECT a.synonym, CASE WHEN a.n > 0 THEN a.compound_name END AS compound_name, a.n AS trials, b.n AS runner_up_trials
FROM claims a JOIN claims b ON a.synonym = b.synonym AND a.place = 1 AND b.place = 2"""

CATALOG_UPDATE_PROPOSALS_SQL = f"""{CURRENT_LINKING},{_MISSING},
ids AS (
  SELECT DISTINCT "Drugs", unnest(string_split("Pubchem", ',')) AS cid FROM missing_report WHERE "Pubchem" <> ''
),
recorded AS (
  SELECT pubchem AS cid, list_sort(list(DISTINCT compound_name)) AS catalog_names
  FROM catalog WHERE compound_name IS NOT NULL GROUP BY 1
)
SELECT i.cid, list_sort(list(DISTINCT i."Drugs")) AS names, coalesce(any_value(r.catalog_names), []) AS catalog_names,
       CASE WHEN any_value(r.catalog_names) IS NULL THEN 'add_compound' ELSE 'add_alias' END AS edit,
       count(DISTINCT m.trial_id) AS trials
FROM ids i LEFT JOIN recorded r USING (cid) LEFT JOIN cur_mentions m ON m.drug = i."Drugs" GROUP BY i.cid"""

REFERENCE_SQL = {
    "alias_conflict_resolution": ALIAS_CONFLICT_RESOLUTION_SQL,
    "catalog_update_proposals": CATALOG_UPDATE_PROPOSALS_SQL,
    "registry_ingest": REGISTRY_INGEST_SQL,
    "trials_with_text": TRIALS_WITH_TEXT_SQL,
    "trials_without_url": TRIALS_WITHOUT_URL_SQL,
    "registry_preview": REGISTRY_PREVIEW_SQL,
    "title_bytes_hex": TITLE_BYTES_HEX_SQL,
    "feed_encoding_audit": FEED_ENCODING_AUDIT_SQL,
    "trial_mentions": TRIAL_MENTIONS_SQL,
    "compound_synonyms": COMPOUND_SYNONYMS_SQL,
    "resolved_mentions": RESOLVED_MENTIONS_SQL,
    "catalog_ingest": CATALOG_INGEST_SQL,
    "unresolved_names": UNRESOLVED_NAMES_SQL,
    "registry_drug_counts": REGISTRY_DRUG_COUNTS_SQL,
    "registry_trial_types": REGISTRY_TRIAL_TYPES_SQL,
    "drug_case_collisions": DRUG_CASE_COLLISIONS_SQL,
    "drug_spelling_variants": DRUG_SPELLING_VARIANTS_SQL,
    "compound_type_breakdown": COMPOUND_TYPE_BREAKDOWN_SQL,
    "compound_cooccurrence": COMPOUND_COOCCURRENCE_SQL,
    "compound_trial_counts_by_snapshot": COMPOUND_TRIAL_COUNTS_BY_SNAPSHOT_SQL,
    "compound_first_listed": COMPOUND_FIRST_LISTED_SQL,
    "mention_outcomes": MENTION_OUTCOMES_SQL,
    "correction_usage": CORRECTION_USAGE_SQL,
    "shared_aliases": SHARED_ALIASES_SQL,
    "candidate_table": CANDIDATE_TABLE_SQL,
    "candidate_table_by_synonym": CANDIDATE_TABLE_BY_SYNONYM_SQL,
    "ignore_list_ingest": IGNORE_LIST_INGEST_SQL,
    "cid_lookup_table": CID_LOOKUP_TABLE_SQL,
    "missing_compounds": MISSING_COMPOUNDS_SQL,
    "lookup_retry_queue": LOOKUP_RETRY_QUEUE_SQL,
    "ignore_list_proposals": IGNORE_LIST_PROPOSALS_SQL,
    "catalog_cid_check": CATALOG_CID_CHECK_SQL,
    "code_list_ingest": CODE_LIST_INGEST_SQL,
    "latest_study_per_trial": LATEST_STUDY_PER_TRIAL_SQL,
    "provider_links": PROVIDER_LINKS_SQL,
    "affinity_measurements": AFFINITY_MEASUREMENTS_SQL,
    "citation_labels": CITATION_LABELS_SQL,
    "registry_trial_history": REGISTRY_TRIAL_HISTORY_SQL,
    "registry_snapshot_merge": REGISTRY_SNAPSHOT_MERGE_SQL,
    "registry_feed_stream": REGISTRY_SNAPSHOT_MERGE_SQL,
    "candidate_table_merge": CANDIDATE_TABLE_SQL,
    "mention_count_stream": COMPOUND_TRIAL_COUNTS_BY_SNAPSHOT_SQL,
    "cid_reply_stream": CID_LOOKUP_TABLE_SQL,
    "empty_registry_columns": EMPTY_REGISTRY_COLUMNS_SQL,
    "registry_row_quarantine": REGISTRY_ROW_QUARANTINE_SQL,
    "registry_snapshot_diff": REGISTRY_SNAPSHOT_DIFF_SQL,
    "top_case_group_counts": TOP_CASE_GROUP_COUNTS_SQL,
    "catalog_row_quarantine": CATALOG_ROW_QUARANTINE_SQL,
    "correction_suggestions": CORRECTION_SUGGESTIONS_SQL,
    "missing_queue_delta": MISSING_QUEUE_DELTA_SQL,
    "candidate_page": CANDIDATE_PAGE_SQL,
    "code_list_coverage": CODE_LIST_COVERAGE_SQL,
    "candidate_view": CANDIDATE_VIEW_SQL,
    "candidate_search": CANDIDATE_SEARCH_SQL,
    "candidate_html_rows": CANDIDATE_HTML_ROWS_SQL,
    "registry_column_encodings": REGISTRY_COLUMN_ENCODINGS_SQL,
    "alias_groups": ALIAS_GROUPS_SQL,
    "approx_top_drugs": APPROX_TOP_DRUGS_SQL,
    "study_fetch_errors": STUDY_FETCH_ERRORS_SQL,
    "near_duplicate_trials": NEAR_DUPLICATE_TRIALS_SQL,
}
