"""Community detection on group memberships by greedy modularity optimisation (Louvain; Blondel et al., 2008).

A group of n members and weight w implies an edge of weight w / (n - 1) between each pair. These edges are never
materialized: a node's edge weight to a community is computed from that community's member counts in the node's groups.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from filingmill.operators.components import (
    connected_components,
    relabel,
    build_star_edges,
)
from filingmill.operators.joins import find_hot_keys, lookup_join, exclude_hot_keys
from filingmill.storage.scratch import Rolling, ScratchFolder

# The search has converged when modularity (at most 1) improves by less than this.
MIN_GAIN = 1e-3
# Target number of memberships per task when repartitioning a large graph.
MEMBERSHIPS_PER_TASK = 500_000

# A node's strength is the total weight of its groups; its reach is the total weight of its edges to other nodes.
_STATE_COLUMNS = ("node", "strength", "reach", "label")


def communities(
    memberships: DataFrame, resolution: float = 1.0, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return each ``node`` with its community's ``group`` (smallest node) and ``size``.

    ``memberships`` has ``node``, ``group``, and the group's ``size`` (at least 2) and ``weight``. Nodes move while
    modularity improves, then each community is contracted into one node of the next level, until convergence.
    Finally, disconnected communities are split into components. A lower ``resolution`` gives larger communities.
    """
    spark = memberships.sparkSession
    with ScratchFolder(spark) as scratch, Rolling(spark) as member_checkpoints, Rolling(
        spark
    ) as label_checkpoints:
        members = original_members = scratch.store(
            memberships.select("group", "node", "weight", "size", F.lit(1).alias("n"))
        )
        total_weight = members.agg(F.sum("weight")).first()[0] or 1.0
        labels = members.select("node", F.col("node").alias("label")).distinct()
        while True:
            with ScratchFolder(spark) as level_scratch:
                moves, gain = _move_nodes(
                    members, total_weight, resolution, min_gain, level_scratch
                )
                labels = label_checkpoints.store(relabel(labels, "label", moves))
                if gain < min_gain:
                    break
                contracted = relabel(members, "node", moves).groupBy(
                    "group", "node", "weight", "size"
                )
                members = member_checkpoints.store(
                    contracted.agg(F.sum("n").alias("n"))
                )
        subgroup_members = lookup_join(original_members, labels, ["node"]).select(
            F.struct("group", "label").alias("group"), "node"
        )
        return connected_components(
            labels.select("node"),
            build_star_edges(scratch.store(subgroup_members), scratch),
        )


def _move_nodes(
    members: DataFrame,
    total_weight: float,
    resolution: float,
    min_gain: float,
    into: ScratchFolder,
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return each ``node`` and ``label`` in the best state, and the modularity gain.

    Nodes move simultaneously and their moves can conflict, so an iteration that lowers modularity is rolled back.
    """
    n = F.col("n")
    nodes = members.groupBy("node").agg(
        F.sum(F.col("weight") * n).alias("strength"),
        F.sum(_edge_weight() * (F.col("size") - n)).alias("reach"),
    )
    proposed_state = into.store(nodes).withColumn("label", F.col("node"))
    best = None
    history = []
    with _Level(members, total_weight, resolution) as level:
        for iteration in count():
            candidate = level.appraise(proposed_state)
            if best is None or candidate.modularity > best.modularity:
                best, candidate = candidate, best
            if candidate:
                candidate.folder.remove()
            history.append(best.modularity)
            if len(history) > 2 and history[-1] - history[-3] < min_gain:
                break
            # The lowest-volume singleton has the highest gain, so starting in that direction merges any group in one pass.
            proposed_state = best.moved(to_heavier=iteration % 2 == 1)
    with best.folder:
        return into.store(best.state.select("node", "label")), history[-1] - history[0]


@dataclass(frozen=True)
class _Partition:
    """A community assignment with each node's best move and the overall modularity, up to a constant."""

    state: DataFrame
    modularity: float
    folder: ScratchFolder

    def moved(self, to_heavier: bool) -> DataFrame:
        """Apply the best moves only towards higher-volume or only towards lower-volume communities, to prevent swaps."""
        label = F.when(
            F.col("is_heavier") == to_heavier, F.col("destination")
        ).otherwise(F.col("label"))
        return self.state.withColumn("label", label).select(*_STATE_COLUMNS)


class _Level:
    """The memberships of one Louvain level, partitioned by node once and cached within a ``with`` block.

    Each iteration shuffles them once, by group, and only groups that span several communities emit candidate moves.
    Hot keys (nodes in very many groups, and groups with very many nodes) stay distributed across all tasks.
    """

    def __init__(self, members: DataFrame, total_weight: float, resolution: float):
        self._total_weight = total_weight
        self._penalty = resolution / total_weight
        n_cores = members.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = max(n_cores, members.count() // MEMBERSHIPS_PER_TASK)
        # A group contracted into a single node adds to that node's strength, but creates no edges to other nodes.
        self._members = members.filter(F.col("n") < F.col("size"))
        self._hubs, self._crowds = (
            find_hot_keys(self._members, [key]) for key in ("node", "group")
        )
        self._by_node = self._dealt(
            exclude_hot_keys(self._members, self._hubs), "node"
        ).sortWithinPartitions("node")

    def __enter__(self) -> "_Level":
        self._by_node.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._by_node.unpersist()

    def appraise(self, state: DataFrame) -> _Partition:
        """Compute the modularity of a materialized state and each node's best move in one pass."""
        folder = ScratchFolder(state.sparkSession)
        volumes = folder.store(
            state.groupBy("label").agg(F.round(F.sum("strength"), 6).alias("volume"))
        )
        with _cached(
            self._dealt(lookup_join(state, volumes, ["label"]), "node")
        ) as nodes:
            candidates = self._offers(self._placed(nodes), folder)
            regular_candidates = self._dealt(
                exclude_hot_keys(candidates, self._hubs), "node"
            ).hint("merge")
            moves = self._best_moves(
                exclude_hot_keys(nodes, self._hubs).join(
                    regular_candidates, "node", "left"
                )
            )
            if self._hubs is not None:
                hubs = nodes.filter(self._hubs)
                hub_candidates = candidates.join(F.broadcast(hubs), "node").unionByName(
                    hubs, allowMissingColumns=True
                )
                moves = moves.union(self._best_moves(hub_candidates))
            loss_observation = Observation()
            moves = folder.store(
                moves.observe(loss_observation, F.sum("loss").alias("sum")).drop("loss")
            )
        return _Partition(
            moves,
            round(-(loss_observation.get["sum"] or 0) / self._total_weight, 8),
            folder,
        )

    def _dealt(self, df: DataFrame, key: str) -> DataFrame:
        return df.repartition(self._n_tasks, key)

    def _placed(self, nodes: DataFrame) -> DataFrame:
        """Join each membership to the ``label`` and ``volume`` of its node's community."""
        labelled_members = self._by_node.join(nodes.hint("merge"), "node")
        if self._hubs is not None:
            labelled_members = labelled_members.unionByName(
                self._members.join(F.broadcast(nodes.filter(self._hubs)), "node")
            )
        return labelled_members.select(
            "group", "weight", "size", "n", "volume", "label", "node"
        )

    def _offers(self, labelled_members: DataFrame, folder: ScratchFolder) -> DataFrame:
        """For each membership, return the group's best candidate ``community`` other than the node's own.

        ``tie`` is the edge weight to that community and ``away`` to all but the node's own; ``cut`` feeds modularity.
        """
        # A member's edge weight to the community minus the weight expected under the null model.
        gain = F.round(
            _edge_weight() * F.col("total")
            - self._penalty * F.col("weight") * F.col("volume"),
            9,
        )
        candidate = F.struct((-gain).alias("order"), "label", "volume", "total")
        top_candidates = _with_top_candidates(
            self._dealt(exclude_hot_keys(labelled_members, self._crowds), "group"),
            candidate,
        )
        if self._crowds is not None:
            top_candidates = top_candidates.unionByName(
                _with_top_candidates_skewed(
                    labelled_members.filter(self._crowds), candidate, folder
                )
            )
        target = F.when(
            F.col("first.label") == F.col("label"), F.col("second")
        ).otherwise(F.col("first"))
        external_weight = _edge_weight() * (F.col("size") - F.col("total"))
        return top_candidates.select(
            "node",
            F.struct(
                target["volume"].alias("volume"), target["label"].alias("label")
            ).alias("community"),
            (_edge_weight() * target["total"]).alias("tie"),
            external_weight.alias("away"),
            (external_weight * F.col("n")).alias("cut"),
        )

    def _best_moves(self, node_candidates: DataFrame) -> DataFrame:
        """Select each node's best move among its candidates, if any, and compute its share of the modularity ``loss``."""
        strength = F.col("strength")
        volume = F.col("volume")
        current_community = F.struct("volume", "label")
        target_weight, external_weight, cut_weight = (
            F.zeroifnull(F.sum(name)).alias(name) for name in ("tie", "away", "cut")
        )
        candidates = node_candidates.groupBy(
            *_STATE_COLUMNS, "volume", "community"
        ).agg(target_weight, external_weight, cut_weight)
        gain = F.round(
            F.col("tie") - self._penalty * strength * F.col("community.volume"), 9
        ).alias("gain")
        best_candidates = candidates.groupBy(*_STATE_COLUMNS, "volume").agg(
            F.max(F.struct(gain, "community")).alias("best"),
            external_weight,
            cut_weight,
        )
        current_gain = F.round(
            F.col("reach")
            - F.col("away")
            - self._penalty * strength * (volume - strength),
            9,
        )
        destination = F.when(F.col("best.gain") > current_gain, F.col("best.community"))
        return best_candidates.select(
            *_STATE_COLUMNS,
            destination["label"].alias("destination"),
            (destination > current_community).alias("is_heavier"),
            (F.col("cut") + self._penalty * strength * volume).alias("loss"),
        )


def _with_top_candidates(labelled_members: DataFrame, candidate: Column) -> DataFrame:
    """Keep multi-community groups, adding each community's ``total`` and the ``first`` and ``second`` candidates."""
    total = F.sum("n").over(Window.partitionBy("group", "label"))
    mixed_groups = (
        labelled_members.withColumn("total", total)
        .filter(F.col("total") < F.col("size"))
        .withColumn("option", candidate)
    )
    group_window = Window.partitionBy("group")
    second_best = F.min(
        F.when(F.col("label") != F.col("first.label"), F.col("option"))
    ).over(group_window)
    return (
        mixed_groups.withColumn("first", F.min("option").over(group_window))
        .withColumn("second", second_best)
        .drop("option")
    )


def _with_top_candidates_skewed(
    labelled_members: DataFrame, candidate: Column, folder: ScratchFolder
) -> DataFrame:
    """Like ``_with_top_candidates``, but use aggregations and lookup joins so that no task gets a whole group."""
    totals = labelled_members.groupBy("group", "weight", "size", "label", "volume").agg(
        F.sum("n").alias("total")
    )
    totals = totals.filter(F.col("total") < F.col("size"))
    totals = folder.store(
        totals.select("group", "label", "total", candidate.alias("option"))
    )
    ranked_df = totals.withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy("option"))
    )
    top_candidates = ranked_df.filter(F.col("rank") <= 2).groupBy("group")
    top_candidates = folder.store(
        top_candidates.agg(
            F.min("option").alias("first"), F.max("option").alias("second")
        )
    )
    return lookup_join(
        lookup_join(labelled_members, totals.drop("option"), ["group", "label"]),
        top_candidates,
        ["group"],
    )


def _edge_weight() -> Column:
    return F.col("weight") / (F.col("size") - 1)


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    try:
        yield df.persist()
    finally:
        df.unpersist()
