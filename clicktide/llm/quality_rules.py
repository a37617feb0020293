"""Rule-based filtering of low-quality text and of boilerplate lines that recur across a host.

Lines are compared by hash only, so no text is shuffled until ``strip_boilerplate`` rewrites the
retained documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.text_signals import SIGNALS, text_signals
from clicktide.llm.texts import WHITESPACE_CHARS
from clicktide.operators.joins import lookup_join
from clicktide.scratch import ScratchSpace


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for dropping documents and lines.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated phrases. A line is boilerplate if it appears in
    more than ``max_line_documents`` of its host's documents, regardless of host size. A document is
    also dropped if fewer than ``min_words`` words, or less than ``min_kept_share`` of its words,
    remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    min_kept_share: float = 0.5


def normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse and trim whitespace, and replace each run of digits with 0."""
    collapsed = F.regexp_replace(
        F.lower(line), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )
    return F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))


def evaluate_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one result per input row, with its ``doc_id`` and the join key ``row``.

    Each result holds the ``text_signals`` counts, ``base_failed``, the zero-based ``removed_lines``,
    ``n_removed_words``, and ``kept``, which is true if the document passes the base rules and has
    enough words left after boilerplate removal.

    Null text has no words, so it fails. Null hosts and ids are treated as ordinary values. Rows
    with the same id count as one document of their host, but each gets its own result.
    """
    scratch = ScratchSpace(docs.sparkSession, "lines")
    keyed_docs = docs.select(
        "doc_id", _row_key(host_col), F.xxhash64(host_col).alias("host"), "text"
    )
    lines = scratch.save(
        keyed_docs.select("doc_id", "row", "host", F.posexplode(F.split("text", "\n")))
        .select(
            "doc_id", "row", "host", "pos", normalise_line(F.col("col")).alias("col")
        )
        .withColumns(
            {"line": F.xxhash64("col"), "words": _normalised_word_count("col")}
        )
        .drop("col")
    ).filter("words > 0")

    doc_count = F.count_distinct(F.struct("doc_id"))
    doc_frequencies = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    boilerplate = doc_frequencies.filter(F.col("documents") > limits.max_line_documents)
    removals = (
        lookup_join(
            lines, boilerplate.select("host", "line"), ["host", "line"], "left_semi"
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("pos", "words"))).alias("removed"))
    )

    num_words = F.col("n_words")
    num_removed = F.col("n_removed_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * num_words
    )
    min_remaining = F.greatest(
        F.lit(limits.min_words), limits.min_kept_share * num_words
    )
    return (
        keyed_docs.select("doc_id", "row", text_signals().alias("signals"))
        .join(removals, "row", "left")
        .select("doc_id", "row", *(f"signals.{name}" for name in SIGNALS), "removed")
        .withColumn("base_failed", (num_words < limits.min_words) | is_repetitive)
        .withColumn("removed_lines", F.coalesce("removed.pos", F.array()))
        .withColumn(
            "n_removed_words", F.expr("aggregate(removed.words, 0L, (a, b) -> a + b)")
        )
        .fillna(0, "n_removed_words")
        .withColumn(
            "kept", ~F.col("base_failed") & (num_words - num_removed >= min_remaining)
        )
        .drop("removed")
    )


def strip_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with boilerplate lines removed."""
    passed = evaluate_quality_rules(docs, host_col, limits).filter("kept")
    passed = passed.select("row", "removed_lines").dropDuplicates(["row"])
    lines = F.split("doc.text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return (
        docs.select(_row_key(host_col), F.struct("*").alias("doc"))
        .join(passed, "row")
        .withColumn("lines", lines)
        .select(F.col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def _row_key(host_col: str) -> Column:
    return F.struct(
        "doc_id", F.xxhash64(host_col, F.isnull(host_col), "text").alias("hash")
    ).alias("row")


def _normalised_word_count(line_col: str) -> Column:
    num_spaces = F.octet_length(line_col) - F.octet_length(
        F.replace(line_col, F.lit(" "))
    )
    return F.when(F.col(line_col) != "", num_spaces + 1).otherwise(0)
