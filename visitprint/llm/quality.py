"""Quality filters with adaptive thresholds per language and source, using only built-in functions.

Distributions vary by group: German has long words, and code sources have many symbols. Each signal is therefore
sketched per language and source, and a document is rejected when it falls far outside its group's interquartile range
(IQR). Unlike a percentile cutoff, this rejects nothing in a group without outliers. Text metrics are computed once, and
only the narrow metrics table is sketched and joined to the thresholds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.llm.columns import input_row_struct, let, row_key, text_or_empty
from visitprint.llm.quantiles import build_sketches, estimate_quantiles
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
PUNCTUATION_PATTERN = r"[\p{P}\p{S}]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. `min_spread` is a floor on the IQR for groups with nearly identical values."""

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("punctuation", "n_punctuation", "word_chars", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.075),
    QualitySignal("stutter", "n_stutters", "n_words", 0.05),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings. A signal may fall up to `reach` IQRs beyond its group's quartiles.

    A (language, source) group with at least `min_documents` documents uses its own quartiles. Smaller groups blend
    theirs with the language-level quartiles, weighted by group size, so one extra document never switches a threshold
    abruptly to another scope. Languages with few documents are blended with the whole corpus in the same way.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 6.0
    min_documents: int = 100


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str | Column] = ("doc_id",),
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the output of `compute_document_metrics` with the `out_of_range` signal names and a `kept` flag.

    `earlier_sketches`, produced by `sketch_signals` on previous batches, are merged in before fitting the thresholds.
    A null language or source forms its own group, and duplicate rows are each counted. Values exactly on a threshold
    pass, null or empty texts fail the base rules, and texts are never truncated.
    """
    metrics = materialize(compute_document_metrics(documents, carry))
    sketches = sketch_signals(metrics, rules)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    thresholds = materialize(fit_thresholds(materialize(sketches), rules))
    joined = lookup_join(
        metrics.withColumn("group", _scope_keys()[0]), thresholds, "group"
    )
    reasons = F.array(
        *(
            F.when(_is_out_of_range(signal, rules.reach), signal.name)
            for signal in rules.signals
        )
    )
    evaluated = joined.select(
        *metrics.columns, F.array_compact(reasons).alias("out_of_range")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_range") == 0)
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass `evaluate_quality`, with their input columns. Only rejected keys are joined back."""
    join_key = F.concat(row_key(), F.to_json(F.struct("lang", "source"))).alias("key")
    evaluated = evaluate_quality(documents, rules, carry=[join_key])
    rejected_keys = materialize(
        evaluated.filter("NOT kept").select("row.key").distinct()
    )
    rows = documents.select(input_row_struct(), join_key)
    return lookup_join(
        rows, rejected_keys, "key", "left_anti", traffic=evaluated.select("row.key")
    ).select("row.*")


def compute_document_metrics(
    documents: DataFrame, carry: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return `row` (a struct of the `carry` columns), `lang`, `source`, the counts for all signals, and `base_failed`.

    The base rules apply to every group: at least ten words, with at most 20% of them in repeated 5-grams.
    """
    text = text_or_empty()
    # Most characters are lowercase letters or spaces. Removing them first makes the rest much cheaper to count.
    other_chars = F.regexp_replace(text, "[a-z ]+", "").alias("unusual")
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"), other_chars
    )
    metrics = documents.select(
        F.struct(*carry).alias("row"),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.inline(
            F.array(
                let(
                    parts,
                    lambda bound: _compute_text_metrics(
                        text, bound["words"], bound["unusual"]
                    ),
                )
            )
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build word count and signal sketches per language and source, from documents that pass the base rules."""
    values = {
        "n_words": F.col("n_words").cast("double"),
        **{signal.name: signal.value() for signal in rules.signals},
    }
    wide_df = metrics.filter(~F.col("base_failed")).withColumns(values)
    long_df = wide_df.unpivot(["lang", "source"], list(values), "signal", "value")
    return build_sketches(long_df, ["lang", "source", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `typical_words` and signal quartiles per `group`, blending its three scopes by document count."""
    scoped = sketches.select(
        F.explode(_scope_keys()).alias("scope"), "signal", "bucket", "n"
    )
    quartiles = estimate_quantiles(
        scoped, ["scope", "signal"], {"low": 0.25, "median": 0.5, "high": 0.75}
    )

    def pivot_stat(signal: str, column: str) -> Column:
        return F.max(F.when(F.col("signal") == signal, F.col(column)))

    scope_stats = quartiles.groupBy("scope").agg(
        pivot_stat("n_words", "n").alias("n_documents"),
        pivot_stat("n_words", "median").alias("typical_words"),
        *(
            pivot_stat(signal.name, side).alias(f"{signal.name}_{side}")
            for signal in rules.signals
            for side in ("low", "high")
        ),
    )
    groups = sketches.select(_scope_keys().alias("scopes")).distinct()
    group_scopes = groups.select(
        F.col("scopes")[0].alias("group"),
        F.posexplode("scopes").alias("width", "scope"),
    )
    stat_cols = scope_stats.drop("scope", "n_documents").columns
    weight = F.least(
        F.try_divide("n_documents", F.lit(rules.min_documents)), F.lit(1.0)
    ).alias("trust")
    widest_first = F.sort_array(
        F.collect_list(F.struct("width", weight, *stat_cols)), asc=False
    ).alias("scopes")
    nested = (
        lookup_join(group_scopes, materialize(scope_stats), "scope", "inner")
        .groupBy("group")
        .agg(widest_first)
    )
    return nested.select(
        "group",
        *(_blend_scopes(F.col("scopes"), stat).alias(stat) for stat in stat_cols),
    )


def _blend_scopes(scopes: Column, stat: str) -> Column:
    """Blend a statistic from the widest scope to the narrowest, weighting each narrower scope by its `trust`."""

    def blend(acc: Column, scope: Column) -> Column:
        return F.coalesce(
            scope["trust"] * scope[stat] + (1 - scope["trust"]) * acc, acc
        )

    return F.aggregate(F.slice(scopes, 2, F.size(scopes)), scopes[0][stat], blend)


def _scope_keys() -> Column:
    """Return a row's grouping keys at three scopes: (language, source), language, and the whole corpus."""
    return F.array(
        F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    )


def _is_out_of_range(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1 = F.col(f"{signal.name}_low")
    q3 = F.col(f"{signal.name}_high")
    # Ratios over few words are noisy, so widen the margin for short documents.
    noise_factor = F.sqrt(
        F.greatest(F.try_divide("typical_words", "n_words"), F.lit(1.0))
    )
    margin = iqr_multiplier * F.greatest(
        (q3 - q1) * noise_factor, F.lit(signal.min_spread)
    )
    too_high = signal.value() > q3 + margin
    return too_high | (signal.value() < q1 - margin) if signal.two_sided else too_high


def _compute_text_metrics(text: Column, words: Column, other_chars: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(other_chars, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(other_chars, F.lit(UPPERCASE_PATTERN)),
        "n_punctuation": F.regexp_count(other_chars, F.lit(PUNCTUATION_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound))
        ),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared as text."""
    n_ngrams = F.size(words) - WINDOW_WORDS + 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        """Pack the hash into the high 32 bits of a long and the start into the low 32, as numbers sort fastest."""
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    candidates = _filter_duplicate_entries(
        F.transform(F.sequence(F.lit(0), n_ngrams - 1), pack_ngram),
        lambda n: F.shiftright(n, 32),
    )
    repeated = _filter_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda entry: entry["words"]
    )
    return F.when(n_ngrams < 2, 0).otherwise(
        let(F.sort_array(repeated["start"]), count_covered_words)
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must order them by that key."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *(key(F.get(ordered, i + k)) for k in (-1, 1))
            ),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
