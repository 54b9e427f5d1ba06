"""Incrementally detect and redact secrets using only Spark SQL functions.

The input may contain every historical version of every path. Each text is content-addressed by its
SHA-256 digest, stored as `blob`. A ledger records the rule versions each blob has been scanned with
and their findings. Each run scans only the (blob, rule version) pairs missing from the ledger,
appends the results, and joins the findings back to every row with that blob. Duplicate texts are
therefore scanned once, and changing a rule reruns only that rule.

The ledger is a directory of Parquet files. It stores offsets, never the secrets themselves. Each
row is self-contained, so interrupted or concurrent runs cannot corrupt it.
"""

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.texts import digest_of, row_struct, text_or_empty
from starkeep.operators.joins import prefilter_by_keys, split_match_candidates
from starkeep.sources.folders import Folder
from starkeep.sources.scratch import materialize, scratch_tables

LEDGER_SCHEMA = """blob binary, rules array<string>,
    findings array<struct<rule string, start long, end long>>"""


class Rule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. The full match is reported if its capture `group`
    has at least `shortest` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}@{sha256(ascii(tuple(self)).encode()).hexdigest()[:12]}"


# Secrets detected by their context or character set.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Secrets in published formats.
FORMAT_RULES = (
    # Match up to the END marker regardless of layout, or else to the end of the base64 lines.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?>(?s:.*?)(?=-----))(?=-----END)|[A-Za-z0-9+/=\r\n\\]*)",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("service_token", r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each row's `keep` columns as the struct `row`, along with the `spans` of its secrets.

    Each span has a `kind`, a `start` and an exclusive `end`, measured in code points. Spans are
    sorted by start, then by rule order, and spans from different rules may overlap. A null or empty
    `text` has no spans. Other columns, such as path and revision, may contain nulls and duplicates.
    """
    keyed_df = docs.select(_blob_digest(), F.struct(*keep).alias("row"))
    joined_df = keyed_df.join(
        _update_ledger_and_get_spans(docs, ledger_path, rules), "blob", "left"
    )
    return joined_df.select("row", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in `text` with a single `placeholder`.

    If an `n_chars` column exists, it is updated to match the redacted text. Rows without secrets,
    including those with null text, are returned unchanged.
    """
    starts = F.array_sort(F.col("spans.start"))
    ends = F.array_sort(F.col("spans.end"))
    # With starts and ends sorted independently, there is a gap of non-secret text wherever an end
    # precedes the next start.
    gaps = F.filter(
        F.arrays_zip(
            F.array_prepend(ends, 0).alias("start"),
            F.array_append(starts, F.length("row.text")).alias("end"),
        ),
        lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size("spans")),
    )

    def extract_gap_texts(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap.start + 1, gap.end - gap.start), ""
            ),
        )

    # Split the text once, outside the loop over gaps, to keep the cost linear in text length.
    redacted_text = F.array_join(
        F.transform(F.array(F.split("row.text", "")), extract_gap_texts)[0], placeholder
    )
    redacted_row = F.col("row").withField("text", redacted_text)
    if "n_chars" in docs.columns:
        length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    row = F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row"))
    spans_df = _update_ledger_and_get_spans(docs, ledger_path, rules)
    candidates_df, unmatched_df = split_match_candidates(
        docs.select(_blob_digest(), row_struct()), spans_df, ["blob"]
    )
    redacted_df = candidates_df.join(spans_df, "blob", "left").select(
        F.inline(F.array(row))
    )
    return redacted_df.union(unmatched_df.select("row.*"))


def _blob_digest() -> Column:
    return digest_of(text_or_empty()).alias("blob")


def _update_ledger_and_get_spans(
    docs: DataFrame, ledger_path: str, rules: Sequence[Rule]
) -> DataFrame:
    """Update the ledger and return the `spans` of each `blob` that contains secrets.

    The result is materialized so that adaptive query execution can split skewed join partitions
    caused by heavily duplicated blobs.
    """
    folder = Folder(docs.sparkSession, ledger_path)
    folder.create()
    texts_df = docs.select(_blob_digest(), text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        pending_df = store(
            _find_unscanned_blobs(
                texts_df.select("blob").distinct(), _read_ledger(folder), rules
            )
        )
        if not pending_df.isEmpty():
            # When few blobs are pending, all other texts are filtered out before the shuffle.
            deduped_df = prefilter_by_keys(
                texts_df, pending_df.select("blob")
            ).dropDuplicates(["blob"])
            _scan(deduped_df.join(pending_df, "blob"), rules).write.mode(
                "append"
            ).parquet(ledger_path)
    return materialize(_spans_by_blob(_read_ledger(folder), rules))


def _read_ledger(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(LEDGER_SCHEMA).parquet(folder.path)


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _find_unscanned_blobs(
    blobs_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, with their missing rule versions as `rules`."""
    scanned_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    missing_rules = F.array_except(_rule_versions(rules), F.coalesce("seen", F.array()))
    pending_df = blobs_df.join(scanned_df, "blob", "left").select(
        "blob", missing_rules.alias("rules")
    )
    return pending_df.where(F.size("rules") > 0)


def _scan(pending_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the pending blobs and return one ledger row per blob.

    The window and the aggregation both reuse the existing partitioning by blob.
    """
    matches_df = pending_df.select(
        "blob", "rules", F.inline_outer(F.concat(*map(_matches, rules)))
    )
    window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum("advance").over(window.rowsBetween(Window.unboundedPreceding, 0))
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return (
        matches_df.withColumn("end", end)
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )


def _matches(rule: Rule) -> Column:
    """Return a rule's matches, each with its end offset relative to the previous match's end.

    Spark does not expose match offsets, so they are derived from the text between matches, which
    is obtained by splitting on the pattern.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(part.before) + F.length(part.match)).alias("advance"),
            F.length(part.match).alias("length"),
            (F.length(part.value) >= rule.shortest).alias("counts"),
        )

    should_extract = F.array_contains("rules", rule.version) & F.regexp_like(
        "text", pattern
    )
    return F.when(should_extract, F.transform(parts, build_match_struct)).otherwise(
        F.array()
    )


def _spans_by_blob(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate findings into sorted `spans` per blob, ignoring outdated rule versions."""
    findings_df = ledger_df.select("blob", F.inline("findings"))
    rule_position = F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
    kind = F.element_at(F.lit([rule.kind for rule in rules]), F.col("place")).alias(
        "kind"
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "place", "end", kind)))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("place")).alias(
        "spans"
    )
    return (
        findings_df.withColumn("place", rule_position)
        .where("place > 0")
        .groupBy("blob")
        .agg(spans)
    )
