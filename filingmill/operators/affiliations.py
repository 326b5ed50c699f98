"""A co-membership graph in which two nodes are neighbours if they share a group."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.operators.components import (
    symmetrize_edges,
    connected_components,
    build_star_edges,
)
from filingmill.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    tiled_join,
    exclude_hot_keys,
)
from filingmill.storage.scratch import (
    Rolling,
    ScratchFolder,
    materialize,
    materialize_and_count,
)

# Groups with more members than this count as large and are not expanded into pairwise edges.
LARGE_GROUP_THRESHOLD = 128
# Approximate number of members per task on each side of the self-join that generates a large group's pairs.
TILE_SIZE = 512
# Number of iterations planned as one query before the lineage is truncated.
ITERATIONS_PER_QUERY = 5


class AffiliationGraph:
    """Compute exact neighbours, components, PageRank and distances from ``group`` and ``node`` memberships.

    A group of n members implies n * n edges, so only small groups are expanded into edges. Nodes that belong
    to exactly the same large groups form a cohort and have the same neighbours in those groups, so values
    propagate through large groups as one aggregate per cohort.
    """

    def __init__(
        self, memberships: DataFrame, large_group_threshold: int = LARGE_GROUP_THRESHOLD
    ):
        self._is_crowd = F.col("size") > large_group_threshold
        sized_df, self._n_crowded = materialize_and_count(
            _with_group_sizes(memberships.select("group", "node")), self._is_crowd
        )
        self.memberships = sized_df.drop("size")
        self._joint = sized_df.filter(F.col("size") > 1)

    def pairs(self) -> DataFrame:
        """Return all neighbour pairs with ``a`` < ``b`` and the ``count`` of groups they share."""
        pairs = self._small_group_pairs().select("a", "b")
        if self._n_crowded:
            pairs = pairs.union(_large_group_pairs(self._joint.filter(self._is_crowd)))
        return pairs.groupBy("a", "b").count()

    def distinct_groups(self) -> DataFrame:
        """Deduplicate groups by member set, returning ``group``, ``node``, ``size`` and the ``count`` of copies."""
        fingerprints = self._joint.groupBy("group").agg(
            _set_fingerprint("node").alias("members")
        )
        unique_groups = fingerprints.groupBy("members").agg(
            F.min("group").alias("group"), F.count("*").alias("count")
        )
        return lookup_join(
            self._joint, materialize(unique_groups.drop("members")), ["group"]
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """The ``degree`` (number of distinct neighbours) of each non-isolated ``node``."""
        ones = self._joint.select(
            "node", F.lit(1).cast("bigint").alias("value")
        ).distinct()
        return materialize(
            self._sum_over_partners(ones).withColumnRenamed("value", "degree")
        )

    def components(self) -> DataFrame:
        """Return every ``node`` with its connected component's ``group`` (smallest node) and ``size``."""
        with ScratchFolder(self._joint.sparkSession) as scratch:
            return connected_components(
                self.memberships.select("node").distinct(),
                build_star_edges(self._joint, scratch),
            )

    def page_rank(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Return the ``degree`` and PageRank ``score`` of each non-isolated ``node``. The scores sum to 1."""
        n_nodes = max(self.degrees.count(), 1)
        scores = self.degrees.withColumn("score", F.lit(1 / n_nodes))
        # Propagating through large groups reads the scores twice, which would double the plan on every iteration.
        checkpoint_interval = 1 if self._n_crowded else ITERATIONS_PER_QUERY
        checkpoints = Rolling(scores.sparkSession)
        for iteration in range(1, iterations + 1):
            # Each neighbour also sends a 1, so the degree is summed along with the score and needs no extra join.
            contributions = scores.select(
                "node",
                (F.col("score") / F.col("degree")).alias("score"),
                F.lit(1).cast("bigint").alias("degree"),
            )
            totals = self._sum_over_partners(contributions)
            scores = totals.withColumn(
                "score", (1 - damping) / n_nodes + damping * F.col("score")
            )
            if iteration % checkpoint_interval == 0:
                scores = checkpoints.store(scores)
        return scores.select("node", "degree", "score")

    def distances(self, sources: DataFrame) -> DataFrame:
        """Return each reachable ``node`` with its nearest ``source`` (smallest on ties) and the distance in ``hops``.

        A breadth-first search propagates the smallest source from nodes to groups to members, without generating pairs.
        """
        min_source = F.min("source").alias("source")
        hot_nodes, hot_groups = (
            find_hot_keys(self._joint, [key]) for key in ("node", "group")
        )
        result_folder = ScratchFolder(sources.sparkSession)
        initial_frontier = sources.select(
            "node", F.col("node").alias("source")
        ).distinct()
        frontier, n_reached = materialize_and_count(
            initial_frontier, into=result_folder
        )
        frontiers = [frontier]
        while n_reached:
            groups = (
                salted_join(self._joint, frontier, ["node"], hot_nodes)
                .groupBy("group")
                .agg(min_source)
            )
            candidates = (
                salted_join(self._joint, groups, ["group"], hot_groups)
                .groupBy("node")
                .agg(min_source)
            )
            # A neighbour of the current frontier is either unvisited or in one of the last two frontiers.
            visited = reduce(DataFrame.union, frontiers[-2:])
            frontier, n_reached = materialize_and_count(
                candidates.join(visited, "node", "left_anti"), into=result_folder
            )
            frontiers.append(frontier)
        return reduce(
            DataFrame.union,
            (df.withColumn("hops", F.lit(hops)) for hops, df in enumerate(frontiers)),
        )

    def _small_group_pairs(self) -> DataFrame:
        members = self._joint.filter(~self._is_crowd)
        left, right = (members.withColumnRenamed("node", endpoint) for endpoint in "ab")
        return left.join(right, ["group", "size"]).filter(F.col("a") < F.col("b"))

    def _sum_over_partners(self, values: DataFrame) -> DataFrame:
        """Sum every value column over each node's distinct neighbours."""
        value_cols = [name for name in values.columns if name != "node"]
        sums = [F.sum(name).alias(name) for name in value_cols]
        messages = self._along_links(values)
        if self._n_crowded:
            self_correction = self._cohorts.join(values, "node").select(
                "node", *((-F.col(name)).alias(name) for name in value_cols)
            )
            messages = messages.unionByName(
                self._across_crowds(values, sums)
            ).unionByName(self_correction)
        return messages.groupBy("node").agg(*sums)

    def _along_links(self, values: DataFrame) -> DataFrame:
        """Propagate each node's values to the neighbours with which it shares no large group."""
        messages = salted_join(
            self._links, values.withColumnRenamed("node", "a"), ["a"], self._hubs
        )
        return messages.drop("a").withColumnRenamed("b", "node")

    def _across_crowds(self, values: DataFrame, aggregates: list[Column]) -> DataFrame:
        """For each node in a large group, aggregate over all nodes it shares a large group with, including itself."""
        cohort_totals = (
            self._cohorts.join(values, "node")
            .groupBy(F.col("cohort").alias("a"))
            .agg(*aggregates)
        )
        neighbour_totals = (
            self._cohort_links.join(cohort_totals, "a")
            .groupBy(F.col("b").alias("cohort"))
            .agg(*aggregates)
        )
        return salted_join(
            self._cohorts, neighbour_totals, ["cohort"], self._large_cohorts
        ).drop("cohort")

    @cached_property
    def _links(self) -> DataFrame:
        edges = self._small_group_pairs().select("a", "b").distinct()
        if self._n_crowded:
            for endpoint in "ab":
                edges = lookup_join(
                    edges,
                    self._cohorts.toDF(endpoint, f"cohort_{endpoint}"),
                    [endpoint],
                    "left",
                )
            cohort_edges = self._cohort_links.toDF("cohort_a", "cohort_b")
            edges = lookup_join(
                edges, cohort_edges, cohort_edges.columns, "left_anti"
            ).select("a", "b")
        return materialize(symmetrize_edges(edges))

    @cached_property
    def _hubs(self) -> Column | None:
        return find_hot_keys(self._links, ["a"])

    @cached_property
    def _cohorts(self) -> DataFrame:
        """Each ``node`` with its ``cohort``, a 128-bit fingerprint of the set of large groups it belongs to."""
        large_group_members = self._joint.filter(self._is_crowd)
        return materialize(
            large_group_members.groupBy("node").agg(
                _set_fingerprint("group").alias("cohort")
            )
        )

    @cached_property
    def _large_cohorts(self) -> Column | None:
        return find_hot_keys(self._cohorts, ["cohort"])

    @cached_property
    def _cohort_links(self) -> DataFrame:
        """Symmetric edges between cohorts ``a`` and ``b`` that share a large group, including self-loops."""
        members = lookup_join(
            self._joint.filter(self._is_crowd), self._cohorts, ["node"]
        )
        members = materialize(
            members.select("group", F.col("cohort").alias("node")).distinct()
        )
        sizes = materialize(members.groupBy("group").agg(F.count("*").alias("size")))
        pairs = symmetrize_edges(
            _large_group_pairs(lookup_join(members, sizes, ["group"]))
        )
        return materialize(pairs.union(members.select("node", "node")).distinct())


def _with_group_sizes(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships and add the group ``size`` in one shuffle. Only hot groups are counted separately."""
    is_hot = find_hot_keys(memberships, ["group"])
    member_count = F.count("group")
    regular_df = exclude_hot_keys(memberships, is_hot).repartition("group").distinct()
    sized_df = regular_df.withColumn(
        "size", member_count.over(Window.partitionBy("group"))
    )
    if is_hot is None:
        return sized_df
    hot_df = materialize(memberships.filter(is_hot).distinct())
    return sized_df.unionByName(
        hot_df.join(
            F.broadcast(hot_df.groupBy("group").agg(member_count.alias("size"))),
            "group",
            "left",
        )
    )


def _large_group_pairs(members: DataFrame) -> DataFrame:
    sides = (
        members.select("group", "size", F.col("node").alias(endpoint))
        for endpoint in "ab"
    )
    matches = tiled_join(*sides, ["group", "size"], F.ceil(F.col("size") / TILE_SIZE))
    return matches.filter(F.col("a") < F.col("b")).select("a", "b")


def _set_fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 128-bit fingerprint."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), column)).alias(half)
            for half in ("high", "low")
        )
    )
