"""Corpus mixing to target token shares using iterative proportional fitting (raking).

Documents are aggregated into *cells*, one per combination of source, language, topic or any other
target column. Raking scales the cells' sampling rates, one dimension at a time, until the expected
token counts satisfy all targets. Each document is then sampled at its cell's rate. Everything uses
the DataFrame API, and the iteration runs only over the cell table.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.names import unique_column_name
from starloom.llm.columns import column, let, text_or_empty, with_struct_fields
from starloom.scaling import lookup, materialize

# Cells hold only a few numbers each, so up to this many are raked in one task without shuffles.
CELLS_PER_TASK = 100_000
SWEEPS_PER_CHECK = 5

# Keywords used to infer a topic when the corpus has no topic labels.
TOPIC_KEYWORDS = {
    "business": "market company customer revenue price investment bank economy".split(),
    "health": "patient disease doctor treatment symptoms medicine hospital".split(),
    "law": "court law license licensed copyright rights contract liability".split(),
    "science": "research experiment theory hypothesis physics chemistry biology".split(),
    "software": "software code function server database token password compiler".split(),
    "sport": "team season league coach championship tournament player".split(),
}

log = logging.getLogger(__name__)


class MixtureTarget(NamedTuple):
    """The target distribution of tokens over the values of one column.

    ``shares`` sets explicit relative weights on any scale; unlisted values get a share of zero. If
    it is omitted, each value's share is proportional to its token count raised to ``exponent``:
    1 preserves the corpus distribution, and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0


class Calibration(NamedTuple):
    """The calibrated cells and the largest remaining difference between a share and its target."""

    cells: DataFrame
    gap: float
    converged: bool


# Smooth sources heavily, languages as is typical for multilingual models, and topics lightly.
DEFAULT_TARGETS = (
    MixtureTarget("source", exponent=0.5),
    MixtureTarget("lang", exponent=0.7),
    MixtureTarget("topic", exponent=0.9),
)


def with_tokens_and_topic(
    docs: DataFrame,
    *,
    text_col: str = "text",
    topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
) -> DataFrame:
    """Add the word count ``n_tokens`` and the ``topic`` with the most distinct keyword matches.

    Matching is exact and case-sensitive, and ties go to the topic whose name sorts first. Texts
    with no keywords, including nulls, are labeled ``general``. Existing columns with either name
    are overwritten.
    """

    def select_topic(matched: Column) -> Column:
        hits = [
            (-F.size(F.array_intersect(matched, _string_array_literal(w))), t)
            for t, w in topics.items()
        ]
        ranked = [
            F.struct(rank.alias("rank"), F.lit(name).alias("topic"))
            for rank, name in hits
        ]
        best = F.array_min(F.array(*ranked))["topic"] if ranked else F.lit(None)
        return F.when(F.size(matched) > 0, best).otherwise("general")

    def build_annotations(words: Column) -> Column:
        keywords = _string_array_literal(
            [word for group in topics.values() for word in group]
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_tokens"),
            let(F.array_intersect(words, keywords), select_topic).alias("topic"),
        )

    words = F.array_remove(F.split(text_or_empty(text_col), r"[\x20\x09-\x0D]"), "")
    return with_struct_fields(
        docs, F.explode_outer(F.array(let(words, build_annotations)))
    )


def calibrate_sampling_rates(
    docs: DataFrame,
    targets: Sequence[MixtureTarget] = DEFAULT_TARGETS,
    *,
    tokens_col: str = "n_tokens",
    budget: float = 0.5,
    max_epochs: float = 1.0,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
) -> Calibration:
    """Compute each cell's ``rate``: the expected number of times each of its documents is sampled.

    ``budget`` is the mixture size as a multiple of the corpus token count, and rates are capped at
    ``max_epochs``. If the targets cannot all be met, raking stops once it no longer improves, sets
    ``converged`` to false and logs a warning. Null is treated as a regular category. Null and
    negative token counts are treated as 0, and a cell with no tokens has rate 0.
    """
    levels = [f"level_{index}" for index in range(len(targets))]
    token_sum = F.sum(F.greatest(column(tokens_col).cast("double"), F.lit(0.0)))
    group_keys = [
        column(t.column).cast("string").alias(level)
        for t, level in zip(targets, levels)
    ]
    cells = materialize(docs.groupBy(*group_keys).agg(token_sum.alias("tokens")))
    n_cells, n_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not n_tokens:
        return Calibration(cells.withColumn("rate", F.lit(0.0)), 0.0, True)

    solver = _RakingSolver(
        levels, budget * n_tokens, max_epochs, in_one_task=n_cells <= CELLS_PER_TASK
    )
    cells = solver.start(cells, targets, min(budget, max_epochs))
    gap = float("inf")
    for _ in range(0, max_sweeps, SWEEPS_PER_CHECK):
        cells = materialize(
            reduce(solver.fit, levels * SWEEPS_PER_CHECK, solver.placed(cells))
        )
        prev_gap, gap = gap, solver.gap(cells)
        if gap <= tolerance or prev_gap - gap <= tolerance / 10:
            break
    if gap > tolerance:
        log.warning("the mix misses a target share by %.4f", gap)
    return Calibration(cells.select(*levels, "tokens", "rate"), gap, gap <= tolerance)


def sample_mixture(
    docs: DataFrame,
    targets: Sequence[MixtureTarget] = DEFAULT_TARGETS,
    *,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
    seed: int = 0,
    **options,
) -> DataFrame:
    """Sample documents to match the target token shares.

    ``options`` are forwarded to ``calibrate_sampling_rates``.

    Adds ``sampling_rate`` and a 1-based ``copy_no``, overwriting columns with those names. A rate
    below 1 is a sampling probability; a rate above 1, which requires raising ``max_epochs``,
    upsamples the row. Sampling uses a hash of the id and ``seed``, so it is deterministic across
    reruns and task retries, and rows with the same id share one random value. Rows with a null id
    are hashed by their cell and token count instead. Empty input returns an empty DataFrame.
    """
    cells = calibrate_sampling_rates(
        docs, targets, tokens_col=tokens_col, **options
    ).cells
    key_col = unique_column_name("_cell", docs)
    rate_col = unique_column_name("_rate", docs)
    rates = cells.select(
        _cell_key(cells.columns[:-2]).alias(key_col), F.round("rate", 9).alias(rate_col)
    )
    keyed_docs = docs.withColumn(
        key_col, _cell_key([target.column for target in targets])
    )
    if cells.count() <= CELLS_PER_TASK:
        docs_with_rates = keyed_docs.join(F.broadcast(rates), key_col)
    else:
        docs_with_rates = lookup(keyed_docs, rates, [key_col])
    fallback_id = F.when(
        column(id_col).isNull(), F.xxhash64(key_col, column(tokens_col))
    )
    sample_hash = F.xxhash64(F.lit(seed), column(id_col), fallback_id)
    uniform_draw = F.shiftrightunsigned(sample_hash, 11) / float(1 << 53)
    n_copies = F.ceil(F.col(rate_col) - uniform_draw).cast("int")
    new_cols = {
        "sampling_rate": F.col(rate_col),
        "copy_no": F.explode(F.sequence(F.lit(1), n_copies)),
    }
    return (
        docs_with_rates.filter(n_copies > 0)
        .withColumns(new_cols)
        .drop(key_col, rate_col)
    )


class _RakingSolver(NamedTuple):
    """Raking operations on a cell table that has one column in ``levels`` per target."""

    levels: list[str]
    wanted_tokens: float
    max_epochs: float
    in_one_task: bool

    def start(
        self, cells: DataFrame, targets: Sequence[MixtureTarget], rate: float
    ) -> DataFrame:
        """Initialize each cell's rate and its target marginal token count in every dimension."""
        cells = self.placed(cells)
        for target, level in zip(targets, self.levels):
            cells = self._with_total(cells, level, F.col("tokens"))
            weight = F.when(F.col("total") > 0, _weight(target, level)).otherwise(0.0)
            cell_weight = weight * F.try_divide("tokens", "total")
            cells = cells.withColumns(
                {f"goal_{level}": weight, f"part_{level}": cell_weight}
            )
        cells = materialize(cells)
        weight_totals = cells.agg(
            *(F.sum(f"part_{level}") for level in self.levels)
        ).first()
        target_marginals = [
            (F.col(f"goal_{level}") * (self.wanted_tokens / (total or 1))).alias(
                f"goal_{level}"
            )
            for level, total in zip(self.levels, weight_totals)
        ]
        initial_rate = F.when(F.col("tokens") > 0, float(rate)).otherwise(0.0)
        return cells.select(
            *self.levels, "tokens", initial_rate.alias("rate"), *target_marginals
        )

    def placed(self, cells: DataFrame) -> DataFrame:
        """Coalesce a small cell table to one partition so that window functions avoid a shuffle."""
        return cells.coalesce(1) if self.in_one_task else cells

    def fit(self, cells: DataFrame, level: str) -> DataFrame:
        """Scale the rates to match the target marginals of one dimension."""
        cells = self._with_total(cells, level, F.col("tokens") * F.col("rate"))
        factor = F.coalesce(F.try_divide(f"goal_{level}", "total"), F.lit(0.0))
        return cells.withColumn(
            "rate", F.least(F.col("rate") * factor, F.lit(self.max_epochs))
        )

    def gap(self, cells: DataFrame) -> float:
        """Return the largest absolute difference between any value's expected and target share."""
        marginals = [
            F.expr(
                f"struct('{level}' AS level, {level} AS value, goal_{level} AS goal)"
            )
            for level in self.levels
        ]
        errors = (
            self.placed(cells)
            .select(F.inline(F.array(*marginals)), F.expr("tokens * rate AS drawn"))
            .groupBy("level", "value")
            .agg(F.abs(F.sum("drawn") - F.max("goal")).alias("miss"))
        )
        return errors.agg(F.max("miss")).first()[0] / (self.wanted_tokens or 1)

    def _with_total(self, cells: DataFrame, level: str, amount: Column) -> DataFrame:
        if self.in_one_task:
            return cells.withColumn(
                "total", F.sum(amount).over(Window.partitionBy(level))
            )
        cells = materialize(cells.drop("total"))
        totals = materialize(cells.groupBy(level).agg(F.sum(amount).alias("total")))
        return lookup(cells, totals, [level], nulls_match=True)


def _weight(target: MixtureTarget, level: str) -> Column:
    if target.shares is None:
        return F.pow("total", F.lit(target.exponent))
    keys = [key for key in target.shares if key is not None]
    shares = F.lit([float(target.shares[key]) for key in keys]).cast("array<double>")
    share_map = F.map_from_arrays(
        _string_array_literal([str(key) for key in keys]), shares
    )
    share = F.coalesce(F.try_element_at(share_map, F.col(level)), F.lit(0.0))
    return F.when(F.col(level).isNull(), float(target.shares.get(None, 0))).otherwise(
        share
    )


def _cell_key(column_names: Sequence[str]) -> Column:
    values = [column(name).cast("string") for name in column_names]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
