"""A training mix with target weights for the branches of a source tree.

The leaves are the combinations of the given columns, for example domain, language and
source.  A budget of tokens flows from the root down by weight.  A branch can't take more
than its tokens times ``epochs``; what it can't take goes to its siblings, by their
weights, and only what all of them can't take goes back to the ancestors' siblings.

Each leaf then takes whole epochs of its documents and a prefix of one more, in an order
drawn from the seed and the epoch.  The prefix ends with the document that reaches the budget.  The
order's first bits cut a leaf into ``SLICES`` slices whose token sums place the end of the
prefix; running totals are needed in that one slice only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.session import ensure_checkpoint_dir

#: Leaves whose budgets are sent to every executor; more are joined by shuffling.
BROADCAST_LEAVES = 100_000
SLICES = 4096


def _same(left: DataFrame, right: DataFrame, names: list[str], ending: str) -> Column:
    """Equal paths; a null level equals another null."""
    equal = F.lit(True)
    for name in names:
        equal &= left[name].eqNullSafe(right[name + ending])
    return equal


def share_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``_budget`` among its branches by ``_weight``, none getting more than its ``_room``; adds ``_given``.

    What one can't take goes to the others, by weight.  Branches without a positive weight come last and share equally.
    Sorted by room per weight, the branches that are filled come first, so running totals tell how many there are.
    """
    family = [F.lit(0), *parent]
    wanted = F.col("_weight") > 0
    first = F.coalesce(F.sum(F.when(wanted, F.col("_room"))).over(Window.partitionBy(*family)), F.lit(0.0))
    split = nodes.select("*", wanted.alias("_wanted"), F.when(wanted, F.col("_weight")).otherwise(1.0).alias("_by"),
                         F.when(wanted, F.least("_budget", first)).otherwise(F.greatest(F.col("_budget") - first, F.lit(0.0))).alias("_of"))
    group = Window.partitionBy(*family, "_wanted")
    before = group.orderBy(F.col("_room") / F.col("_by"), name).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    filled = so_far("_room") + F.col("_room") / F.col("_by") * (F.sum("_by").over(group) - so_far("_by")) <= F.col("_of")
    split = split.withColumn("_filled", filled)
    left = F.col("_of") - F.coalesce(F.sum(F.when(F.col("_filled"), F.col("_room"))).over(group), F.lit(0.0))
    share = F.col("_by") * left / F.sum(F.when(~F.col("_filled"), F.col("_by"))).over(group)
    return split.withColumn("_given", F.when(F.col("_filled"), F.col("_room")).otherwise(F.least(share, F.col("_room")))).select(*nodes.columns, "_given")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float, epochs: int) -> DataFrame:
    """Tokens to take from each leaf as ``_given``; a branch without a weight of its own has weight 1.

    ``leaves`` has one row per combination of ``levels``, with its ``_held`` tokens.
    """
    above = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("_held").alias("_held")).withColumn("_room", F.col("_held") * F.lit(float(epochs)))
        if above is None:
            nodes = nodes.withColumn("_budget", F.lit(float(budget)))
        else:
            over = above.select(*[F.col(name).alias(f"{name}_above") for name in path[:-1]], F.col("_given").alias("_budget"))
            nodes = nodes.join(over, _same(nodes, over, path[:-1], "_above")).select(*nodes.columns, "_budget")
        own = [(*branch, float(weight)) for branch, weight in weights.items() if len(branch) == depth]
        if own:
            kinds = ", ".join(f"{name}_own {leaves.schema[name].dataType.simpleString()}" for name in path)
            own = leaves.sparkSession.createDataFrame(own, f"{kinds}, _own double")
            nodes = nodes.join(own, _same(nodes, own, path, "_own"), "left").select(*nodes.columns, F.coalesce("_own", F.lit(1.0)).alias("_weight"))
        else:
            nodes = nodes.withColumn("_weight", F.lit(1.0))
        above = share_out(nodes, path[:-1], path[-1])
    return above.select(*levels, "_held", "_given")


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[tuple, float], share: float = 1.0, epochs: int = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen documents with all their columns, plus ``mix_tokens`` and ``mix_epoch`` (from 0).

    ``weights`` maps paths from the root, such as ``("web", "en")``, to weights among siblings.
    The budget is ``share`` times all tokens (words).  A null level is a branch of its own.  Texts
    without words cost nothing and come with the epochs taken, those of a leaf without any words once.
    Repeated rows are drawn separately.  Columns of the added names are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.drop("mix_epoch", "mix_tokens")
    # Numbered columns can't clash with the names used here.
    own = {name: f"column{k}" for k, name in enumerate(docs.columns)}
    id_col, text_col, names = own[id_col], own[text_col], [own[level] for level in levels]
    words = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.toDF(*own.values()).withColumn("mix_tokens", words)
    leaves = rows.groupBy(*names).agg(F.sum("mix_tokens").alias("_held")).checkpoint()
    held, count = leaves.agg(F.coalesce(F.sum("_held"), F.lit(0)), F.count(F.lit(1))).first()
    amount = F.bround("_given").cast("long")
    whole = F.when(F.col("_held") > 0, F.least(F.lit(epochs), F.floor(F.col("_amount") / F.col("_held")))).otherwise(1).cast("int")
    plan = (leaf_budgets(leaves, names, weights, share * held, epochs).withColumn("_amount", amount).withColumn("_whole", whole)
            .select(*[F.col(name).alias(f"{name}_leaf") for name in names], "_whole",
                    F.greatest(F.lit(0), F.col("_amount") - F.col("_whole") * F.col("_held")).alias("_rest")).checkpoint())
    per_leaf = F.broadcast if count <= BROADCAST_LEAVES else lambda frame: frame
    # The epoch that a leaf takes a prefix of is the one after its whole epochs.
    order = F.xxhash64(F.lit(seed), "_whole", id_col, text_col)
    ranked = (rows.join(per_leaf(plan), _same(rows, plan, names, "_leaf")).select(*rows.columns, "_whole", "_rest")
              .withColumn("_order", order).withColumn("_slice", F.pmod("_order", F.lit(SLICES)).cast("int")))
    slices = ranked.where("_rest > 0").groupBy(*names, "_slice").agg(F.sum("mix_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    before = F.sum("_sum").over(Window.partitionBy(*names).orderBy("_slice")) - F.col("_sum")
    ends = slices.withColumn("_before", before).where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_sum") >= F.col("_rest")))
    # One row per leaf.
    ends = ends.select(*[F.col(name).alias(f"{name}_end") for name in names], F.col("_slice").alias("_end"), "_before")
    placed = ranked.join(per_leaf(ends), _same(ranked, ends, names, "_end"), "left")
    times = F.col("_whole") + F.coalesce(((F.col("_rest") > 0) & (F.col("_slice") < F.col("_end"))).cast("int"), F.lit(0))
    early = placed.where(times > 0).select(*rows.columns, F.explode(F.sequence(F.lit(0), times - 1)).alias("mix_epoch"))
    running = F.coalesce(F.sum("mix_tokens").over(
        Window.partitionBy(*names).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (placed.where("_rest > 0 and _slice = _end").withColumn("_running", running)
            .where("_before + _running < _rest").select(*rows.columns, F.col("_whole").alias("mix_epoch")))
    return early.unionAll(last).toDF(*docs.columns, "mix_tokens", "mix_epoch")
