"""Column expressions that shape catalog rows for display: display names,
compound links, affinity text, citation keys and labels, vendor links and the
trial tag on the drug status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curalink.functions.text import col_of, split_dropping_trailing

# URL prefixes of the public compound database: the structure image service and
# the compound page, each followed by the compound id.
STRUCTURE_IMAGE_URL = "https://pubchem.ncbi.nlm.nih.gov/image/imgsrv.fcgi?cid="
COMPOUND_PAGE_URL = "https://pubchem.ncbi.nlm.nih.gov/compound/"
# Anchor appended to a compound page to open its vendor section.
VENDOR_SECTION = "#section=Chemical-Vendors"

# Tag put before the drug status of compounds that have trials.
TRIAL_TAG = "Covid trial"

ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def tag_status(status: Column | str, trials: Column | str, tag: str = TRIAL_TAG) -> Column:
    """', '-joined tag (when trials exist) and status (when not null); '' when neither."""
    return F.concat_ws(", ", F.when(col_of(trials).isNotNull(), F.lit(tag)), col_of(status))


def display_name(clinical: Column | str, name: Column | str) -> Column:
    """The clinical name unless it is null, empty or '-'; else the compound name."""
    clinical = col_of(clinical)
    return F.when(clinical.isNull() | clinical.isin("", "-"), col_of(name)).otherwise(clinical)


def prefixed_link(base: str, cid: Column | str) -> Column:
    """base + cid when the id is non-empty, else null."""
    cid = col_of(cid)
    return F.when(cid.isNotNull() & (cid != ""), F.concat(F.lit(base), cid))


def affinity_type_html(c: Column) -> Column:
    """Subscripts every 50, then the i of Ki, then the D of KD; Kd is untouched."""
    c = F.replace(c, F.lit("50"), F.lit("<sub>50</sub>"))
    c = F.replace(c, F.lit("Ki"), F.lit("K<sub>i</sub>"))
    return F.replace(c, F.lit("KD"), F.lit("K<sub>D</sub>"))


def affinity_items(c: Column | str) -> Column:
    """Items of an affinity list: split on the literal ', ', trailing empty items dropped."""
    return split_dropping_trailing(c, ", ")


def affinity_type_at(types: Column, i: Column) -> Column:
    """Type at position i, the first type when types run out, null when there are none."""
    return F.coalesce(F.get(types, i), F.get(types, 0))


def affinity_html(types: Column | str, values: Column | str, sep: str = "<br/>") -> Column:
    """'TYPE = VALUE' per value, joined by sep; '' without values."""
    type_items = affinity_items(types)
    value_items = affinity_items(values)
    parts = F.transform(
        value_items,
        lambda v, i: F.concat(
            affinity_type_html(F.coalesce(affinity_type_at(type_items, i), F.lit(""))), F.lit(" = "), v
        ),
    )
    return F.array_join(parts, sep)


def reference_items(refs: Column | str) -> Column:
    """', ' made ',' then split on ','; inner empty items kept, trailing ones dropped."""
    return split_dropping_trailing(F.replace(col_of(refs), F.lit(", "), F.lit(",")), ",")


def reference_key(item: Column) -> Column:
    """A key containing PMID: (case-sensitive) is lower-cased whole."""
    return F.when(item.contains("PMID:"), F.lower(item)).otherwise(item)


def reference_list(refs: Column | str) -> Column:
    """array<struct<label, key>> of the references, label as written."""
    return F.transform(reference_items(refs), lambda x: F.struct(x.alias("label"), reference_key(x).alias("key")))


def citation_label(item: Column, pos: Column, style: str = "alpha") -> Column:
    """Label of a reference at zero-based pos: alpha gives [a]..[z] then [],
    number gives [pos+1], ref gives the item itself."""
    if style == "alpha":
        letter = F.when(pos < len(ALPHABET), F.substring(F.lit(ALPHABET), pos + 1, 1)).otherwise(F.lit(""))
        return F.concat(F.lit("["), letter, F.lit("]"))
    if style == "number":
        return F.concat(F.lit("["), (pos + 1).cast("string"), F.lit("]"))
    if style == "ref":
        return item
    raise ValueError(f"unknown citation style {style!r}")


def provider_link(
    provider: Column | str,
    pubchem: Column | str,
    needle: str = "zinc.example.org",
    page_url: str = COMPOUND_PAGE_URL,
) -> Column:
    """Vendor-catalog link when the provider contains the needle, the free-text
    provider otherwise, and the compound database's vendor page when missing."""
    provider = col_of(provider)
    return (
        F.when(provider.contains(needle), F.concat(F.lit('<a href="'), provider, F.lit('">ZINC Vendors</a>')))
        .when(provider.isNotNull(), F.concat(F.lit("provider:"), provider))
        .otherwise(
            F.concat(
                F.lit('<a href="'),
                F.lit(page_url),
                F.coalesce(col_of(pubchem), F.lit("")),
                F.lit(VENDOR_SECTION),
                F.lit('">Pubchem Vendors</a>'),
            )
        )
    )
