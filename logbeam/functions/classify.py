"""Row classifiers: bot flag, endpoint type, status category, performance class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logbeam.profiles import Profile


def is_bot(user_agent: Column, profile: Profile) -> Column:
    """True when the agent contains the bot marker, case-sensitively; NULL agent is False."""
    return F.coalesce(user_agent.contains(profile.bot_marker), F.lit(False))


def endpoint_type(endpoint: Column, profile: Profile) -> Column:
    if profile.api_match == "contains":
        api = endpoint.contains(profile.api_marker)
    elif profile.api_match == "prefix":
        api = endpoint.startswith(profile.api_marker)
    else:
        raise ValueError(f"unknown api_match {profile.api_match!r}")
    rule = F.when(api, F.lit(profile.api_label))
    if profile.admin_prefix is not None:
        rule = rule.when(endpoint.startswith(profile.admin_prefix), F.lit(profile.admin_label))
    return rule.otherwise(F.lit(profile.web_label))


def status_category(status: Column, profile: Profile) -> Column:
    """First match of < 300, < 400, < 500; everything else, NULL included, is a server error."""
    return (
        F.when(status < 300, F.lit(profile.success))
        .when(status < 400, F.lit(profile.redirect))
        .when(status < 500, F.lit(profile.client_error))
        .otherwise(F.lit(profile.server_error))
    )


def performance_class(latency: Column, profile: Profile) -> Column:
    """FAST / NORMAL / SLOW by latency; a NULL latency is SLOW."""
    return (
        F.when(latency < profile.fast_below, F.lit("FAST"))
        .when(latency < profile.normal_below, F.lit("NORMAL"))
        .otherwise(F.lit("SLOW"))
    )
