"""Bank ownership history, and the graph of holding companies connected by shared banks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.operators.graphs import connected_components, resolve_chain_ends
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.operators.series import drop_null_keys
from ledgerpanel.plans.ratios import NO_PARENT_ID, has_parent
from ledgerpanel.schemas import FILING_KEY
from ledgerpanel.workspace import materialize, stage


def get_parents_by_date(panel: DataFrame) -> DataFrame:
    """Return at most one row per bank and date with its parent, resolving conflicts to the smallest parent id."""
    return (
        drop_null_keys(panel, [*FILING_KEY, "bhcid"])
        .groupBy(*FILING_KEY)
        .agg(F.min("bhcid").alias("bhcid"))
    )


def build_ownership_spells(panel: DataFrame) -> DataFrame:
    """Return one row per run of a bank's consecutive filings under the same parent. Missing quarters do not end a run."""
    bank_window = Window.partitionBy("rssdid").orderBy("date")
    return (
        get_parents_by_date(panel)
        .withColumn(
            "starts_spell", ~F.col("bhcid").eqNullSafe(F.lag("bhcid").over(bank_window))
        )
        .withColumn("spell_no", F.count_if("starts_spell").over(bank_window))
        .groupBy("rssdid", "spell_no", "bhcid")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_dates"),
        )
    )


def find_holding_successors(panel: DataFrame) -> DataFrame:
    """Find each holding company's direct successor and the final company in its acquisition chain.

    The successor is the most common next parent among the banks that the company held on its last date.
    """
    next_parent = F.lead("bhcid").over(Window.partitionBy("rssdid").orderBy("date"))
    transitions = get_parents_by_date(panel).withColumn(
        "successor", F.nullif(next_parent, F.lit(NO_PARENT_ID))
    )

    # Every bank held on a company's last date is a departure, so departures alone give that date and its successor counts.
    departures = transitions.where(
        has_parent() & ~F.col("successor").eqNullSafe(F.col("bhcid"))
    )
    successor_counts = departures.groupBy("bhcid", "date", "successor").agg(
        F.count("successor").alias("votes")
    )
    sort_key = F.struct(-F.unix_date("date"), -F.col("votes"), "successor")
    links = successor_counts.groupBy("bhcid").agg(
        F.max("date").alias("last_date"),
        F.min(sort_key)["successor"].alias("successor"),
    )
    return resolve_chain_ends(links, "bhcid", "successor").withColumnRenamed(
        "end", "final_bhcid"
    )


def find_ownership_families(panel: DataFrame) -> DataFrame:
    """Group banks transitively connected by shared holding companies, labelling each group with its smallest bank id.

    Each bank is represented by its smallest parent id, with edges from that parent to its other parents. Connected
    components then runs on holding companies alone, with fewer edges than the full bank-to-parent graph.
    """
    parent = F.when(has_parent(), F.col("bhcid")).alias("bhcid")
    links = stage(
        panel.where(F.isnotnull("rssdid")).select("rssdid", parent).distinct()
    )
    min_parents = materialize(links.groupBy("rssdid").agg(F.min("bhcid").alias("node")))
    components = materialize(
        connected_components(
            join_lookup(links, min_parents, ["rssdid"]).select("node", "bhcid")
        )
    )

    # A company that shares no bank with another forms a singleton component.
    parent_links = links.where(F.isnotnull("bhcid")).withColumnRenamed("bhcid", "node")
    members = join_lookup(parent_links, components, ["node"], "left").withColumn(
        "family", F.coalesce("component", "node")
    )
    families = members.groupBy("family").agg(
        F.min("rssdid").alias("family_id"),
        F.count_distinct("rssdid").alias("n_banks"),
        F.count_distinct("node").alias("n_holdings"),
    )
    linked_banks = join_lookup(
        members.select("rssdid", "family").distinct(), families, ["family"]
    ).drop("family")
    standalone_banks = min_parents.rows.where(F.isnull("node")).select(
        "rssdid",
        F.col("rssdid").alias("family_id"),
        F.lit(1).alias("n_banks"),
        F.lit(0).alias("n_holdings"),
    )
    return linked_banks.unionByName(standalone_banks)
