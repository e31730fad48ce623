"""Copies of the text logs that can be given away without telling who the clients are."""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession, functions as F

from logmill.functions.pseudonyms import pseudonymize_addresses
from logmill.session import new_output_dir
from logmill.sources.sinks import read_index, write_index
from logmill.sources.tables import read_table

SOURCES = {"access": "access_lines", "syslog": "syslog_lines", "app": "app_lines"}


def pseudonymize_logs(spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all text log lines with pseudonyms for network addresses, one table for each source.

    Runs with the same ``secret`` agree on the pseudonyms, and whoever has it can tell the addresses,
    so keep it away from the lines.  Without one, a new secret is used and forgotten.
    """
    secret, out_dir = secret or token_hex(32), out_dir or new_output_dir(spark, "shared-logs")
    written = []
    for source, table in SOURCES.items():
        lines = read_table(spark, data_dir, table).select(
            F.lit(source).alias("source"), "line_id", pseudonymize_addresses(F.col("message"), secret).alias("message"))
        write_index(lines, f"{out_dir}/{source}", ())
        written.append(read_index(spark, f"{out_dir}/{source}", lines.schema))
    return reduce(DataFrame.unionByName, written)
