"""Ownership jobs: resolve and store the chains, then query owners and their ledger spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_PARAMS, LedgerParams
from ..operators import control, ownership
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.tables import TableFolder
from .medallion import LedgerModel


def _chains(spark: SparkSession, folder: str, params: LedgerParams) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = TableFolder(spark, folder)
    return ownership.resolve_ownership(t.read("companies"), t.read("ownership_edges"), params.max_depth)


def ownership_chain_resolution(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Resolve the chains and store them, replacing the previous snapshot; return the stored rows."""
    target = work_dir(spark, "ownership")
    _chains(spark, folder, params).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ownership_paths(spark, folder, params=DEFAULT_PARAMS):
    return ownership.ownership_paths(_chains(spark, folder, params))


def common_owners(spark, folder, params=DEFAULT_PARAMS):
    return ownership.common_owners(_chains(spark, folder, params))


def spend_by_ultimate_owner(spark, folder, params=DEFAULT_PARAMS):
    typed = LedgerModel.from_folder(spark, folder, params).typed
    return ownership.spend_by_owner(typed, _chains(spark, folder, params))


def indirect_owners(spark, folder, params=DEFAULT_PARAMS):
    return ownership.indirect_owners(_chains(spark, folder, params))


def _store(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def competing_suppliers_same_owner(spark, folder, params=DEFAULT_PARAMS):
    """Categories in which several companies of one ultimate owner were paid."""
    return ownership.competing_suppliers(LedgerModel.from_folder(spark, folder, params).typed, _chains(spark, folder, params))


def attributed_owner_spend(spark: SparkSession, folder: str, secret: str = "demo", params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Spend by pseudonymised owner and effective stake; the stored table holds neither names nor ids."""
    ensure_checkpoint_dir(spark)
    t = TableFolder(spark, folder)
    typed = LedgerModel.from_folder(spark, folder, params).typed
    return _store(spark, ownership.attributed_spend(typed, t.read("companies"), t.read("ownership_edges"), secret, params.max_depth), "owner-spend")


def controlling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The economic group of every registered company, stored as a snapshot."""
    ensure_checkpoint_dir(spark)
    t = TableFolder(spark, folder)
    return _store(spark, control.controlling_groups(t.read("companies"), t.read("ownership_edges")), "groups")


def member_group_concentration(spark, folder, params=DEFAULT_PARAMS):
    """Supplier concentration of each member, plain and by economic group."""
    groups = controlling_groups(spark, folder)
    return control.member_group_concentration(LedgerModel.from_folder(spark, folder, params).fact, groups, params.target_term)
