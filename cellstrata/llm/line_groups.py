"""Compare lines that share segments without materializing candidate pairs.

Variants of one line share hundreds of segments, and the number of pairs grows quadratically. Segments are therefore
merged into a few groups per line, and each group is semi-joined with itself: a line stops at its first match, and
only lines, never pairs, are shuffled or stored. Large groups are split into blocks and spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.llm.long_lines import COPARTITIONED_JOIN_SETTINGS
from cellstrata.operators.staging import stage
from cellstrata.session import configured

_NGRAM_SIZE = 4
_SKETCH_WORDS = 32
# An edit removes the n-grams that overlap it and adds as many new ones.
NGRAMS_PER_EDIT = 2 * _NGRAM_SIZE
# Number of code points a task holds for one join side of its blocks.
_MAX_TEXT_PER_TASK = 1 << 22
_TASKS_PER_CORE = 4
# Blocks with fewer code points per side are not worth the cost of replicating their lines.
_MIN_BLOCK_SIDE = 1 << 14


def build_candidate_groups(links: DataFrame) -> DataFrame:
    """Return ``(group, id)`` memberships such that each ``leader`` shares a group with every line linked to it.

    Leaders of the same variants are also linked, so two hops towards the smallest leader merge most of them.
    Computing full connected components would chain unrelated lines together. Members that share a segment have a
    common bit set in their ``marks`` bitmasks.
    """
    endpoints = links.select(
        F.explode(F.array("id", "leader")).alias("id"), "leader", "marks"
    )
    min_leaders = stage(endpoints.groupBy("id").agg(F.min("leader").alias("next"))).rows
    groups = min_leaders.toDF("leader", "next").join(
        min_leaders.toDF("next", "group"), "next"
    )
    return (
        endpoints.join(groups, "leader")
        .groupBy("group", "id")
        .agg(F.bit_or("marks").alias("marks"))
    )


def compute_sketches(lines: DataFrame) -> DataFrame:
    """Compute a ``sketch`` bitset of hashed character n-grams for each ``id``, with n-gram ``counts`` per 64-bit word.

    The bits distinguish ordinary prose, and the counts distinguish highly repetitive lines.
    """
    # Duplicate input rows produce duplicate lines, which must be counted only once.
    distinct_lines = lines.select("id", "length", "line").repartition("id").distinct()
    utf32_lines = distinct_lines.select(
        "id", "length", F.encode("line", "UTF-32").alias("wide")
    )
    ngram_offsets = utf32_lines.withColumn(
        "start", F.expr(f"explode(sequence(0, greatest(length - {_NGRAM_SIZE}, 0)))")
    )
    ngrams = ngram_offsets.selectExpr(
        "id", f"hash(substring(wide, start * 4 + 1, {_NGRAM_SIZE * 4})) AS gram"
    )
    word_index = F.pmod(F.shiftright("gram", 6), _SKETCH_WORDS).alias("word")
    sketch_words = ngrams.groupBy("id", word_index).agg(
        F.expr("bit_or(shiftleft(1L, gram & 63)) AS bits"), F.count("*").alias("n")
    )

    def pivot_to_array(value_sql: str) -> Column:
        return F.expr(
            f"array({', '.join(f'bit_or(if(word = {n}, {value_sql}, 0))' for n in range(_SKETCH_WORDS))})"
        )

    return sketch_words.groupBy("id").agg(
        pivot_to_array("bits").alias("sketch"), pivot_to_array("int(n)").alias("counts")
    )


def min_ngram_difference() -> Column:
    """Return a lower bound on the number of n-grams that differ between a line and its ``other_`` counterpart.

    Each edit contributes at most ``NGRAMS_PER_EDIT``.
    """
    word_diff_template = "greatest(bit_count(sketch[{0}] ^ other_sketch[{0}]), abs(counts[{0}] - other_counts[{0}]))"
    return F.expr(" + ".join(map(word_diff_template.format, range(_SKETCH_WORDS))))


def later_in_groups(
    members: DataFrame, lines: DataFrame, similar: Column, size_threshold: int
) -> DataFrame:
    """Return the ``id`` of each probe member (``asks`` is true) that is ``similar`` to an earlier one in its group.

    Only groups with more than ``size_threshold`` members are searched. ``similar`` may reference the group's ``size``
    and the columns of ``lines``, prefixed with ``other_`` for the earlier line.
    """
    assignments, num_tasks = _assign_to_blocks(members, size_threshold)
    task_line_ids = assignments.select("task", "id").repartition("id").distinct()
    task_lines = (
        task_line_ids.join(lines, "id")
        .repartitionById(num_tasks, "task")
        .hint("shuffle_hash")
    )
    probe_side, build_side = (
        assignments.where(side_filter)
        .repartitionById(num_tasks, "task")
        .join(task_lines, ["task", "id"])
        for side_filter in ("asks", "NOT asks")
    )
    build_side = build_side.toDF(
        *(f"other_{name}" for name in build_side.columns)
    ).hint("shuffle_hash")
    is_earlier_candidate = F.expr(
        "task = other_task AND block = other_block AND other_first < first AND (marks & other_marks) != 0"
    )
    with configured(lines.sparkSession, COPARTITIONED_JOIN_SETTINGS):
        return stage(
            probe_side.join(
                build_side, is_earlier_candidate & similar, "left_semi"
            ).select("id")
        ).rows


def _assign_to_blocks(members: DataFrame, size_threshold: int) -> tuple[DataFrame, int]:
    """Assign members to join blocks, returning the assignments and the number of tasks.

    Each member gets one row per ``block`` and join side it belongs to, with the block's ``task``. ``asks`` is true on
    the probe side. A group with too much work or text for one task is split along both sides into square blocks,
    which minimizes the number of lines needed to cover their pairs.
    """
    min_tasks = _TASKS_PER_CORE * members.sparkSession.sparkContext.defaultParallelism
    total_length = F.sum("length")
    probe_length = F.sum(F.when(F.col("asks"), F.col("length")))
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        total_length.alias("text"),
        (total_length.cast("double") * probe_length).alias("work"),
    )
    splits_for_memory = F.ceil(F.col("text") / _MAX_TEXT_PER_TASK)
    eligible_groups = group_stats.where(f"size > {size_threshold} AND work > 0")
    groups = stage(
        eligible_groups,
        work=F.sum("work"),
        held=F.sum(splits_for_memory * F.col("text")),
    )
    num_tasks = max(min_tasks, (groups.totals["held"] or 0) // _MAX_TEXT_PER_TASK)
    tasks_per_group = F.col("work") * min_tasks / (groups.totals["work"] or 1)
    splits_for_work = F.ceil(
        F.least(F.sqrt(tasks_per_group), F.col("text") / _MIN_BLOCK_SIDE)
    )
    group_splits = groups.rows.select(
        "group", "size", F.greatest(splits_for_memory, splits_for_work).alias("cuts")
    )

    replicated = members.join(group_splits, "group").withColumn(
        "across", F.expr("explode(sequence(0, cuts - 1))")
    )
    replicated = replicated.withColumn(
        "asks", F.expr("explode(array_distinct(array(asks, false)))")
    )
    split_index = F.pmod(F.xxhash64("id"), "cuts")
    block_id = F.when(
        F.col("asks"), F.xxhash64("group", split_index, "across")
    ).otherwise(F.xxhash64("group", "across", split_index))
    task_id = F.pmod(block_id, num_tasks).cast("int")
    return (
        stage(
            replicated.select(
                task_id.alias("task"),
                block_id.alias("block"),
                "size",
                "asks",
                "id",
                "marks",
            )
        ).rows,
        num_tasks,
    )
