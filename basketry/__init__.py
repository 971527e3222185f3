"""Market-basket analysis on Spark: frequent itemsets, association rules, and supporting jobs."""

import sys

from pyspark import cloudpickle

from basketry.functions.items import normalize_items, parse_items
from basketry.functions.thresholds import Threshold
from basketry.jobs.convert import rows_to_records, text_to_records, wide_csv_to_text
from basketry.jobs.mine import MiningTask, mine_text_files, mine_wide_csv
from basketry.operators.baskets import Baskets, clean_baskets, parse_baskets
from basketry.operators.features import feature_baskets
from basketry.operators.mining import frequent_itemsets, mine, mine_rules
from basketry.operators.supplied import association_rules
from basketry.sources.inputs import read_text_baskets
from basketry.streaming.mining import Outputs, mine_file_stream, mine_stream
from basketry.streaming.source import read_stream

# Pickle executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Baskets",
    "MiningTask",
    "Outputs",
    "Threshold",
    "association_rules",
    "clean_baskets",
    "feature_baskets",
    "frequent_itemsets",
    "mine",
    "mine_file_stream",
    "mine_rules",
    "mine_stream",
    "mine_text_files",
    "mine_wide_csv",
    "normalize_items",
    "parse_baskets",
    "parse_items",
    "read_stream",
    "read_text_baskets",
    "rows_to_records",
    "text_to_records",
    "wide_csv_to_text",
]
