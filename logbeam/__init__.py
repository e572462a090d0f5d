"""logbeam: access-log analytics on Apache Spark.

A library of lazy DataFrame operators that validate and enrich HTTP access-log
rows, build traffic reports, flag slow or failing endpoints, check data quality
and store raw, cleaned and aggregated layers.  Every operator takes and returns
a DataFrame; nothing runs until the caller triggers an action.
"""

from logbeam.profiles import BASIC, EXTENDED, Profile

__all__ = ["BASIC", "EXTENDED", "Profile"]
