"""Secret scans with a trigram index.

Each rule's pattern yields the trigrams that any match must contain, as
alternatives of which one must be present in full. An index lists, for every
such trigram, the documents that hold it; intersecting these lists leaves few
candidates, on which alone the pattern runs. A pattern without mandatory
trigrams runs on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import broadcast_within, let, replace_columns
from curalink.session import checkpoint_dir
from curalink.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: A private key from its header to the END line of the same type; the header alone
#: if none follows before the next header.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1PRIVATE KEY-----)?"
)

RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("key", PRIVATE_KEY),
)

#: Patterns that branch into more alternatives than this are cut short there: the
#: query then asks for less and lets more candidates through, never fewer.
ALTERNATIVES = 64


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-cased trigrams, one of which every match holds in full; None
    if some match may do without any."""

    def runs(tree, heads: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        """heads: alternatives as runs of fixed text, the last of them still open."""
        for kind, value in tree:
            name = str(kind)
            if name == "LITERAL":
                heads = [(*h[:-1], h[-1] + chr(value).lower()) for h in heads]
            elif name == "SUBPATTERN":
                heads = runs(value[3], heads)
            elif name == "BRANCH" and len(heads) * len(value[1]) <= ALTERNATIVES:
                heads = [x for branch in value[1] for x in runs(branch, heads)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and 2 * len(heads) <= ALTERNATIVES:
                heads = heads + runs(value[2], heads)
            elif name == "AT":
                continue
            else:
                heads = [(*h, "") for h in heads]
        return list(dict.fromkeys(heads))

    sets = [frozenset(r[i : i + 3] for r in h for i in range(len(r) - 2)) for h in runs(regex_tree.parse(pattern), [("",)])]
    return None if not all(sets) else sorted(set(sets), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, id): which documents hold which of the trigrams, ignoring case."""
    lowered = docs.select("id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "id")


def _candidates(docs: DataFrame, rules) -> DataFrame:
    """(id, kinds): documents that fulfil a rule's trigram query."""
    asked = [(r.kind, sorted(s)) for r in rules for s in trigram_query(r.pattern) or []]
    wanted = sorted({t for _, s in asked for t in s})
    clauses = docs.sparkSession.range(1).select(
        F.explode(
            F.array(*[
                F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("clause"), F.lit(t).alias("trigram"), F.lit(len(s)).alias("needed"))
                for n, (kind, s) in enumerate(asked) for t in s
            ])
        ).alias("c")
    ).select("c.*")
    met = (
        trigram_index(docs, wanted)
        .join(F.broadcast(clauses), "trigram")  # one row per trigram of the rules
        .groupBy("id", "kind", "clause", "needed")
        .agg(F.collect_set("trigram").alias("seen"))
        .filter(F.size("seen") == F.col("needed"))
    )
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def match_spans(text: Column, rule: SecretRule) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, kind>>, in code
    points, without those whose group is too short."""
    cut = let(
        F.struct(
            F.split(text, rule.pattern, -1).alias("gaps"),
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hits"),
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("parts"),
        ),
        lambda c: F.zip_with(
            F.slice(c["gaps"], 1, F.size(c["hits"])),
            F.arrays_zip(c["hits"].alias("hit"), c["parts"].alias("part")),
            lambda gap, h: F.struct(
                F.char_length(gap).alias("gap"), F.char_length(h["hit"]).alias("length"), F.char_length(h["part"]).alias("part")
            ),
        ),
    )
    span = lambda start, end: F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return F.aggregate(
        cut,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + m["length"]).alias("at"),
            F.when(
                m["part"] >= rule.min_chars,
                F.concat(acc["spans"], F.array(span(acc["at"] + m["gap"], acc["at"] + m["gap"] + m["length"]))),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )


def find_secrets(docs: DataFrame, rules=RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds column ``secrets``: array<struct<start, end, kind>> by start, then in
    the order of the rules.

    Each row is scanned by its own text; rows may repeat, and ids may be null or
    shared. Null and empty texts hold no secrets. An input column named
    ``secrets`` is replaced, all others are kept."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"))
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    indexed = [r for r in rules if trigram_query(r.pattern) is not None]
    if indexed:
        slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        found = _candidates(slim, indexed).checkpoint()
        found = broadcast_within(found, F.octet_length(F.array_join("kinds", ",")))
        rows = rows.join(found, F.col("row").getField(id_col).eqNullSafe(F.col("id")), "left")
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    spans = []
    for rule in rules:
        worth = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) if rule in indexed else F.lit(True)
        spans.append(F.when(worth & text.rlike(rule.pattern), match_spans(text, rule)).otherwise(none))
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    ranked = F.sort_array(
        F.transform(F.concat(*spans), lambda s: F.struct(s["start"], F.element_at(order, s["kind"]).alias("rank"), s["end"], s["kind"]))
    )
    secrets = F.transform(ranked, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.select(replace_columns("row", rows, {"secrets": secrets}))


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by the mask; overlapping spans, which are
    sorted by start, share one mask."""
    joined = F.aggregate(
        secrets,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(
                (s["start"] >= acc["at"]),
                F.concat(acc["parts"], F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))),
            ).otherwise(acc["parts"]).alias("parts"),
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.char_length(text))),
    )
    return F.when(F.size(secrets) == 0, text).otherwise(joined)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of the three basic kinds counted, a digest of their
    places, and all spans found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return find_secrets(docs).select(
        "doc_id", *[count(k) for k in basic],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
