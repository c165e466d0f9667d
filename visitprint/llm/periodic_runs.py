"""Detect and collapse periodic runs: repeated word sequences, such as the output of a generator stuck in a loop.

A run is a maximal span of words that repeats with a minimal period and meets the `RunConfig` length thresholds.
Words are split on ASCII whitespace and compared exactly.

Texts are exploded into overlapping tiles for each octave of periods. The tiles are shuffled, so a very long text is
spread over many tasks and duplicate texts are processed only once. The resulting fragments are shuffled by text and
period, then merged. Only texts with tiles are joined to their runs; all others bypass the shuffle.

Each input row produces one output row, regardless of its id and including duplicates; empty input gives empty output.
Null and empty texts have no runs, texts are never truncated, and input columns cannot collide with output columns.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitprint.llm.columns import input_row_struct, let, text_or_empty, replace_text
from visitprint.llm.run_tiles import (
    NO_RECURRENCE,
    RunConfig,
    split_into_tiles,
    has_tiles,
    find_tile_matches,
)
from visitprint.llm.tasks import ROW_SLICE_BYTES, map_text_batches, slice_by_text_size
from visitprint.operators.frames import union_all
from visitprint.operators.lookups import lookup_join
from visitprint.operators.workspace import materialize

_INT, _BYTES = pa.int32(), pa.binary()
TILE_SCHEMA = pa.schema(
    {
        "digest": _BYTES,
        "octave": _INT,
        "offset": _INT,
        "boundaries": _INT,
        "codes": _BYTES,
    }
)
FRAGMENT_SCHEMA = pa.schema(
    {"digest": _BYTES, "period": _INT, "start": _INT, "end": _INT}
)


def find_runs(documents: DataFrame, rule: RunConfig = RunConfig()) -> DataFrame:
    """Return each input `row` with its `runs` and its `collapsed` text.

    `runs` lists (`start`, `period`, `length`) in words, with zero-based starts, sorted by start and then period.
    `collapsed` omits every word that lies in a run after its first period, along with the whitespace preceding it.
    """
    rows = documents.select(input_row_struct(), text_or_empty().alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    runs = _merge_fragments(
        _find_run_fragments(_explode_tiles(rows.select("text", "digest"), rule), rule),
        rule,
    )

    def remove_repeats(words: Column) -> Column:
        def slice_words(span: Column) -> Column:
            return F.slice(
                words,
                span["start"] + 1,
                F.least(span["end"], F.size(words)) - span["start"],
            )

        return F.array_join(F.flatten(F.transform("kept", slice_words)), "")

    collapsed_text = let(
        F.regexp_extract_all("text", F.lit(r"\s*+\S*+"), 0), remove_repeats
    )
    is_tiled = map_text_batches(
        documents.sparkSession,
        lambda: partial(has_tiles, rule=rule),
        "boolean",
        rows.text,
        slice_bytes=ROW_SLICE_BYTES,
    )
    flagged = rows.withColumn("tiled", is_tiled)
    joined = lookup_join(
        flagged.where("tiled"),
        materialize(_aggregate_runs_by_text(runs)),
        "digest",
        traffic=rows,
    )
    return union_all([joined, flagged.where("NOT tiled")]).select(
        "row",
        F.coalesce("runs", F.array()).alias("runs"),
        F.when(F.col("kept").isNull(), F.col("text"))
        .otherwise(collapsed_text)
        .alias("collapsed"),
    )


def collapse_runs(documents: DataFrame, rule: RunConfig = RunConfig()) -> DataFrame:
    """Collapse every run to its first period. Rows without runs are returned unchanged."""
    return replace_text(
        find_runs(documents, rule), F.size("runs") > 0, F.col("collapsed")
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats, or null if there are none. Comparison is exact; ties keep the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _explode_tiles(texts: DataFrame, rule: RunConfig) -> DataFrame:
    def generate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, digests in slice_by_text_size(batch.columns, ROW_SLICE_BYTES):
                yield from _to_record_batches(
                    [
                        (digests[row].as_py(), *tile)
                        for row, *tile in split_into_tiles(text, rule)
                    ],
                    TILE_SCHEMA,
                )

    return texts.mapInArrow(
        generate_tiles, from_arrow_schema(TILE_SCHEMA)
    ).dropDuplicates(["digest", "octave", "offset"])


def _find_run_fragments(tiles: DataFrame, rule: RunConfig) -> DataFrame:
    def find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments = [
                (digest, period, offset + start, offset + end)
                for digest, octave, offset, boundaries, codes in zip(
                    *batch.to_pydict().values()
                )
                for period, start, end in find_tile_matches(
                    codes, octave, boundaries, rule
                )
            ]
            yield from _to_record_batches(fragments, FRAGMENT_SCHEMA)

    return tiles.mapInArrow(find_fragments, from_arrow_schema(FRAGMENT_SCHEMA))


def _merge_fragments(fragments: DataFrame, rule: RunConfig) -> DataFrame:
    """Merge overlapping or adjacent match intervals and keep those long enough to qualify as runs."""
    window = Window.partitionBy("digest", "period").orderBy("start", "end")
    period = F.col("period").cast("long")
    return (
        fragments.withColumn(
            "apart", F.col("start") > F.max("end").over(_preceding_rows(window))
        )
        .withColumn("interval", F.count_if("apart").over(window))
        .groupBy("digest", "period", "interval")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start") + period).alias("length"),
        )
        .where(
            F.col("length")
            >= F.greatest(F.lit(rule.min_words), rule.min_repeats * period)
        )
        .select("digest", F.col("start").cast("long"), period, "length")
    )


def _aggregate_runs_by_text(runs: DataFrame) -> DataFrame:
    """For each text with runs, collect its `runs` and the `kept` word spans outside their repeats."""
    repeat_start = F.col("start") + F.col("period")
    end = F.col("start") + F.col("length")
    prev_max_end = F.zeroifnull(
        F.max(end).over(
            _preceding_rows(
                Window.partitionBy("digest").orderBy(repeat_start, "period")
            )
        )
    )
    kept_span = F.when(
        F.col("resume") < repeat_start,
        F.struct(F.col("resume").alias("start"), repeat_start.alias("end")),
    )
    tail_span = F.struct(
        F.max(end).alias("start"), F.lit(NO_RECURRENCE).cast("long").alias("end")
    )
    return (
        runs.withColumn("resume", prev_max_end)
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias(
                "runs"
            ),
            F.concat(F.sort_array(F.collect_list(kept_span)), F.array(tail_span)).alias(
                "kept"
            ),
        )
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _to_record_batches(rows: list[tuple], schema: pa.Schema) -> list[pa.RecordBatch]:
    return [pa.record_batch(list(map(list, zip(*rows))), schema)] if rows else []
