"""tablesleuth: profile a bundle of related tables with Spark.

Finds keys and foreign keys with confidence, profiles every column, scores
table quality, documents columns with semantic roles, checks constraints,
and answers a fixed family of business questions, all as DataFrame plans
over whole tables.
"""

from .bundle import RETAIL_TABLES, Bundle

__all__ = ["Bundle", "RETAIL_TABLES"]
