"""Allowlist and denylist filters based on semi joins and anti joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.operators.skew import skew_join


def apply_allow_deny_lists(
    df: DataFrame, allow: DataFrame | None = None, deny: DataFrame | None = None
) -> DataFrame:
    """Keep rows that match ``allow`` and do not match ``deny``. Each list is optional and joined on all its columns."""
    filtered = df
    for list_df, join_type in ((allow, "left_semi"), (deny, "left_anti")):
        if list_df is not None:
            filtered = skew_join(filtered, list_df, list_df.columns, join_type)
    return filtered.select(*df.columns)


def filter_by_catalog(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Keep rows whose ``asset_id`` is in ``assets``."""
    return apply_allow_deny_lists(df, assets.select("asset_id"))


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``."""
    return apply_allow_deny_lists(df, users.select("user_id"))


def filter_by_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep rows whose ``session_id`` is in ``sessions``."""
    return apply_allow_deny_lists(df, sessions.select("session_id"))
