"""Run a corpus query over the tables of a data folder, and store its result."""

import argparse
import inspect

from tripclock.llm import queries
from tripclock.session import build_session
from tripclock.sources.tables import Table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser("python -m tripclock.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    spark = build_session()
    Table(spark, arguments.output).replace(
        QUERIES[arguments.query](spark, arguments.data_dir)
    )
