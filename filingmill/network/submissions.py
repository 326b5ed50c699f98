"""The submission catalog and joint filer graph. Filers that share a submission are called partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.functions.dates import real_day
from filingmill.functions.filings import DELAY_NOTICES, accession, submitter
from filingmill.functions.text import is_digits, strip_leading_zeros
from filingmill.operators.affiliations import AffiliationGraph
from filingmill.operators.communities import communities
from filingmill.operators.joins import lookup_join
from filingmill.operators.ranking import share_of_total
from filingmill.sources.tables import SnapshotTable
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.scratch import materialize

CATALOG_SCHEMA = (
    "accession string, ciks string, n_filers bigint, n_filenames bigint, filename string, form_type string, "
    "date_filed string, first_listed date"
)


def listings(raw: DataFrame) -> DataFrame:
    """Return raw rows with a numeric CIK and a parsable accession number, added as ``accession``."""
    with_accession = raw.filter(is_digits(F.col("cik"))).withColumn(
        "accession", accession(F.col("filename"))
    )
    return with_accession.dropna(subset="accession")


def catalog_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table that holds the last saved output of ``catalog``."""
    return warehouse.snapshot_table("submissions", CATALOG_SCHEMA)


def catalog(raw: DataFrame) -> DataFrame:
    """Deduplicate to one row per submission, so that joint submissions are counted and downloaded once.

    Includes all filers, even those whose rows are dropped in staging. Filename, form type and filing date come from
    the most recently loaded row. Partial aggregation runs before the single shuffle, so duplicate rows are cheap.
    """
    latest = F.max(
        F.struct("loaded_at", "index_file_date", "filename", "form_type", "date_filed")
    )
    ciks = F.sort_array(F.collect_set("cik"))
    return (
        listings(raw)
        .groupBy("accession")
        .agg(
            F.array_join(ciks, ",").alias("ciks"),
            F.size(ciks).cast("bigint").alias("n_filers"),
            F.size(F.collect_set("filename")).cast("bigint").alias("n_filenames"),
            *(
                latest[name].alias(name)
                for name in ("filename", "form_type", "date_filed")
            ),
            F.min(real_day(F.col("index_file_date"))).alias("first_listed"),
        )
    )


def submitter_shares(raw: DataFrame) -> DataFrame:
    """Return each submitter's submission, distinct filer and self-filed counts, and its share of all submissions."""
    listings_df = listings(raw).withColumn("submitter", submitter(F.col("accession")))
    is_self_filed = strip_leading_zeros(F.col("cik")) == strip_leading_zeros(
        F.col("submitter")
    )
    submissions = listings_df.groupBy("accession").agg(
        F.bool_or(is_self_filed).alias("is_own")
    )
    volumes = submissions.groupBy(submitter(F.col("accession")).alias("submitter")).agg(
        F.count("*").alias("n_submissions"), F.count_if("is_own").alias("n_own")
    )
    filer_counts = listings_df.groupBy("submitter").agg(
        F.count_distinct("cik").alias("n_filers")
    )
    counts = materialize(
        volumes.join(filer_counts, "submitter").select(
            "submitter", "n_submissions", "n_filers", "n_own"
        )
    )
    return counts.withColumn("share", share_of_total(counts, "n_submissions"))


class JointFilerGraph:
    """Graph of filers linked by joint submissions. Build it once and reuse it across queries."""

    def __init__(self, raw: DataFrame):
        self.listings = listings(raw)
        # An 18-digit accession number fits in a bigint, which is cheaper to shuffle than a string.
        accession_id = F.replace("accession", F.lit("-")).try_cast("bigint")
        self.network = AffiliationGraph(
            self.listings.select(
                accession_id.alias("group"), F.col("cik").alias("node")
            )
        )

    def pairs(self) -> DataFrame:
        """Return each partner pair with its shared submission count and Jaccard similarity (``overlap``)."""
        totals = materialize(self.network.memberships.groupBy("node").count())
        pairs = materialize(
            self.network.pairs().toDF("cik_a", "cik_b", "shared_submissions")
        )
        for side in "ab":
            pairs = lookup_join(
                pairs, totals.toDF(f"cik_{side}", f"total_{side}"), [f"cik_{side}"]
            )
        n_shared = F.col("shared_submissions")
        jaccard = n_shared / (F.col("total_a") + F.col("total_b") - n_shared)
        return pairs.select("cik_a", "cik_b", n_shared, jaccard.alias("overlap"))

    def groups(self) -> DataFrame:
        """Return each filer's connected component and number of direct partners."""
        members = (
            self.network.components()
            .join(self.network.degrees, "node", "left")
            .fillna(0, "degree")
        )
        return members.select("node", "group", "size", "degree").toDF(
            "cik", "group_cik", "group_size", "n_partners"
        )

    def rank(self, iterations: int = 20) -> DataFrame:
        """Compute PageRank for every filer with at least one partner."""
        return self.network.page_rank(iterations).toDF("cik", "n_partners", "score")

    def late_filer_distance(self) -> DataFrame:
        """Return each reachable filer's hop count to the nearest filer with a late filing notice."""
        late_filers = self.listings.filter(
            F.col("form_type").isin(*DELAY_NOTICES)
        ).select(F.col("cik").alias("node"))
        return (
            self.network.distances(late_filers)
            .select("node", "hops", "source")
            .toDF("cik", "hops", "nearest_late_cik")
        )

    def communities(self) -> DataFrame:
        """Assign each filer with a partner to a community, returning the community's minimum CIK and size.

        Each distinct set of filers is weighted by the log of its submission count, so that one high-volume pair
        cannot dominate the graph.
        """
        members = communities(
            self.network.distinct_groups().withColumn("weight", F.log1p("count"))
        )
        return members.select("node", "group", "size").toDF(
            "cik", "community_cik", "community_size"
        )
