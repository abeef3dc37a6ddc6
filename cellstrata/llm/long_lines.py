"""Candidate generation for similar lines whose edit distance threshold grows with their length.

A line that allows k edits is indexed by its first k + 1 segments. A similar line of equal or greater length contains
one of them unchanged, preceded by as many edits as segments. Segment i is therefore searched for within i code
points of its original position. Lines of similar length use the same segment width, so a line needs about one probe
per code point, regardless of its edit threshold.

The probes are over ten times the size of the text, and very few match another line. The index is therefore
partitioned into cells by line length and segment number. Each cell receives only the relevant substring of a line,
and probes are generated, looked up and mostly discarded within that cell's task. Probes are shuffled only when a cell
is too large for one task. Cells are searched in multiple passes to bound disk usage.

Chance segment matches increase with the number of lines. To prune them, consider the first segment at whose end the
cumulative edit count is below the segment count: it is unchanged, and the preceding segment has at most one edit.
A segment match therefore also requires a matching context, which is either half of the preceding segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import create_small_dataframe, stage
from cellstrata.session import configured

# Each task stores its cell's segments in a hash table, at about 100 bytes per segment.
_SEGMENTS_PER_TASK = 2_500_000
_MIN_CELLS = 32
_BAND_GROWTH_FACTOR = 1.2
# Per-row shuffle overhead, excluding the text, in code points.
_ROW_WEIGHT = 24
_MIN_PASS_BUDGET = 1 << 26
_HALVES = ("near", "far")
# (half, shift) pairs. The two unshifted halves come first; an edit in the near half can shift the far half.
_CONTEXTS = (("near", 0), ("far", 0), ("far", -1), ("far", 1))
# Lets a join on cell and key reuse the existing partitioning by cell.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _SearchCell(NamedTuple):
    """An index partition covering segments ``low`` to ``high``, each ``width`` code points wide.

    ``lines`` is the number of lines with an edit threshold between ``fewest`` and ``most``.
    """

    fewest: int
    most: int
    low: int
    high: int
    width: int
    lines: int

    @property
    def segments(self) -> int:
        return self.lines * (self.high - self.low + 1)

    @property
    def fits_task(self) -> bool:
        return self.segments <= _SEGMENTS_PER_TASK

    @property
    def weight(self) -> int:
        """Estimated shuffle size of searching this cell, in code points."""
        margins = (
            self.high
            + min(self.low, self.most - self.low)
            + (self.width + 1 if self.low else 0)
        )
        text_size = self.segments * self.width + self.lines * margins
        return (
            text_size + self.lines * _ROW_WEIGHT
            if self.fits_task
            else text_size * _ROW_WEIGHT
        )


def link_shared_segments(
    lines: DataFrame, line_counts: Mapping[int, int], length_per_edit: int
) -> DataFrame:
    """Link each line's ``id`` to the ``leader`` of every segment it contains, excluding self-links.

    The leader is the smallest id among the lines indexed by that segment. Two similar lines are therefore linked
    either directly or through a third line. Each segment sets a bit in its link's ``marks`` bitmask.
    ``line_counts`` maps each edit threshold to its number of lines.
    """
    cells = list(
        _plan_search_cells(
            line_counts,
            length_per_edit,
            lines.sparkSession.sparkContext.defaultParallelism,
        )
    )
    budget = max(_MIN_PASS_BUDGET, sum(cell.segments * cell.width for cell in cells))
    pass_results = (
        _run_search_pass(lines, batch, sorted(line_counts), length_per_edit)
        for batch in _plan_search_passes(cells, budget)
    )
    with configured(lines.sparkSession, COPARTITIONED_JOIN_SETTINGS):
        return union_all(stage(links).rows for links in pass_results)


def _plan_search_cells(
    line_counts: Mapping[int, int], length_per_edit: int, cores: int
) -> Iterator[_SearchCell]:
    """Yield cells of roughly equal size. Length bands with more lines get fewer segment numbers per cell."""
    total_segments = sum((edits + 1) * count for edits, count in line_counts.items())
    target_size = min(_SEGMENTS_PER_TASK, total_segments // max(_MIN_CELLS, 2 * cores))
    bands: list[list[int]] = []
    for edits in sorted(line_counts):
        extended_band = [*bands[-1], edits] if bands else []
        if (
            not bands
            or edits >= extended_band[0] * _BAND_GROWTH_FACTOR
            or sum(map(line_counts.get, extended_band)) > _SEGMENTS_PER_TASK
        ):
            bands.append([])
        bands[-1].append(edits)
    for band in bands:
        min_edits = band[0]
        max_edits = band[-1]
        num_lines = sum(line_counts[edits] for edits in band)
        step = max(1, target_size // num_lines)
        width = min_edits * length_per_edit // (min_edits + 1)
        for low in range(0, max_edits + 1, step):
            yield _SearchCell(
                min_edits,
                max_edits,
                low,
                min(low + step - 1, max_edits),
                width,
                num_lines,
            )


def _plan_search_passes(
    cells: Sequence[_SearchCell], budget: int
) -> Iterator[list[_SearchCell]]:
    """Batch cells that use the same join strategy. Only the last cell of a batch may push it over the budget."""
    for fits_task in (True, False):
        batch, shuffle_size = [], 0
        for cell in (cell for cell in cells if cell.fits_task == fits_task):
            batch.append(cell)
            if (shuffle_size := shuffle_size + cell.weight) >= budget:
                yield batch
                batch, shuffle_size = [], 0
        if batch:
            yield batch


def _run_search_pass(
    lines: DataFrame,
    cells: Sequence[_SearchCell],
    edit_thresholds: Sequence[int],
    length_per_edit: int,
) -> DataFrame:
    spark = lines.sparkSession
    fits_task = cells[0].fits_task
    cell_rows = [(cell_id, *cell[:-1]) for cell_id, cell in enumerate(cells)]
    cell_layout = F.broadcast(
        create_small_dataframe(
            spark,
            cell_rows,
            "cell int, fewest int, most int, low int, high int, width int",
        )
    )
    # A cell can match lines up to its maximum line length plus the allowed insertions.
    max_lengths = [(cell.most + 1) * length_per_edit - 1 + cell.most for cell in cells]
    routes = [
        (edits, cell_id, max_length)
        for cell_id, (cell, max_length) in enumerate(
            zip(cells, max_lengths, strict=True)
        )
        for edits in edit_thresholds
        if max(cell.fewest, cell.low) <= edits <= max_length // length_per_edit
    ]
    allowed_edits = F.expr(f"int(length div {length_per_edit})")
    edits = F.least(allowed_edits, F.col("most"))
    segment = F.col("segment")
    width = F.col("width")
    last_segment = F.least(F.col("high"), edits)

    def get_earliest_start(segment_number: Column) -> Column:
        """Return a segment's earliest start, given that later edits must offset any deletions before it."""
        return segment_number * width - F.least(segment_number, edits - segment_number)

    offset = F.greatest(get_earliest_start(F.col("low")) - width - 1, F.lit(0))
    # Otherwise the join on id below infers this filter for only some consumers of the substrings, shuffling them twice.
    routed = lines.where("id IS NOT NULL").withColumn("edits", allowed_edits)
    routed = routed.join(
        F.broadcast(
            create_small_dataframe(spark, routes, "edits int, cell int, reach bigint")
        ),
        "edits",
    )
    substring = F.substring(
        "line", offset + 1, last_segment * (width + 1) + width - offset
    ).alias("stretch")
    substrings = (
        routed.where("length <= reach")
        .join(cell_layout, "cell")
        .select("cell", "id", "length", substring)
    )
    if fits_task:
        substrings = substrings.repartitionById(len(cells), "cell")

    def with_utf32_text(df: DataFrame) -> DataFrame:
        """Join the cell layout and encode as UTF-32, so that slicing cost depends only on the slice length."""
        return df.join(cell_layout, "cell").withColumns(
            {"wide": F.encode("stretch", "UTF-32"), "offset": offset}
        )

    def hash_segment(start: Column) -> Column:
        """Return a 32-bit join key that packs into one word with the cell id. A collision only adds a candidate."""
        segment_bytes = F.substring(
            "wide", (start - F.col("offset")) * 4 + 1, width * 4
        )
        return F.shiftright(F.xxhash64(segment_bytes), 32).cast("int").alias("key")

    def hash_preceding_half(start: Column, half: str) -> Column:
        """Hash the ``near`` or ``far`` half of the segment ending at ``start``, clipped to the start of the line."""
        middle = start - F.shiftright(width, 1)
        bounds = (middle, start) if half == "near" else (start - width, middle)
        begin, end = (F.greatest(position, F.lit(0)) for position in bounds)
        return F.hash(
            F.substring("wide", (begin - F.col("offset")) * 4 + 1, (end - begin) * 4)
        )

    is_indexed = allowed_edits <= F.col("most")
    segment_numbers = F.sequence("low", last_segment)
    segments = with_utf32_text(substrings).withColumn(
        "segment", F.explode(F.when(is_indexed, segment_numbers))
    )
    segments = segments.withColumns(
        {half: hash_preceding_half(segment * width, half) for half in _HALVES}
    )
    context_bounds = {
        f"{agg_name}_{half}": F.call_function(agg_name, F.col(half))
        for half in _HALVES
        for agg_name in ("min", "max")
    }
    # Aggregate to one row per join key, so that each probe matches at most one row.
    index = segments.groupBy("cell", hash_segment(segment * width)).agg(
        F.when(F.min("id") == F.max("id"), F.min("id")).alias("other"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        *(bound.alias(name) for name, bound in context_bounds.items()),
    )
    first_unprobed = F.when(segment > F.col("low"), (segment - 1) * (width + 1) + 1)
    starts = F.sequence(
        F.greatest(get_earliest_start(segment), first_unprobed), segment * (width + 1)
    )
    start = F.col("start")
    is_own_segment = (
        is_indexed
        & (start % width == 0)
        & start.between(F.col("low") * width, last_segment * width)
    )
    probes = (
        with_utf32_text(substrings)
        .withColumn("segment", F.explode(segment_numbers))
        .withColumn("start", F.explode(starts))
    )
    probes = probes.select("cell", "id", "length", "start", hash_segment(start))

    matches = probes.join(
        index.hint("shuffle_hash" if fits_task else "merge"), ["cell", "key"]
    ).where(
        f"NOT other <=> id AND length BETWEEN shortest AND longest + longest div {length_per_edit}"
    )
    # Carrying the text on every probe is too expensive, so join only the matches back to it to compute contexts.
    hits = matches.groupBy("id", "cell").agg(
        F.collect_list(F.struct("start", "key", "other", *context_bounds)).alias("hits")
    )
    matches = with_utf32_text(
        hits.join(substrings.hint("merge"), ["id", "cell"])
    ).select("*", F.inline("hits"))

    def hash_context(half: str, shift: int) -> Column:
        context_hash = hash_preceding_half(start + shift, half)
        return F.when(
            context_hash.between(F.col(f"min_{half}"), F.col(f"max_{half}")),
            context_hash,
        )

    return _links(
        matches.withColumns(
            {
                "own": is_own_segment,
                "contexts": F.array(*starmap(hash_context, _CONTEXTS)),
            }
        )
    )


def _links(matches: DataFrame) -> DataFrame:
    """Link each matched probe's ``id`` to its ``leader``. Segments shared by several lines are split by context."""
    contexts = matches.select(
        "cell",
        "key",
        "id",
        "own",
        "other",
        F.posexplode_outer("contexts").alias("number", "context"),
    )
    owner_id = F.when(F.col("own") & (F.col("number") < len(_HALVES)), F.col("id"))
    leader_id = F.coalesce(
        "other", F.min(owner_id).over(Window.partitionBy("context", "key", "cell"))
    )
    with_leader = contexts.where("context IS NOT NULL").select(
        "cell", "key", "id", leader_id.alias("leader")
    )
    links = with_leader.where("leader != id").groupBy("cell", "id", "leader")
    return links.agg(F.expr("bit_or(shiftleft(1L, key & 63)) AS marks")).drop("cell")
