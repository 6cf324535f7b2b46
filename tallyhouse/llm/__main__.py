"""Run a corpus query from the command line."""

import inspect

from tallyhouse.cli import main
from tallyhouse.llm import queries

if __name__ == "__main__":
    functions = inspect.getmembers(queries, inspect.isfunction)
    main(
        jobs={
            name: query
            for name, query in functions
            if query.__module__ == queries.__name__
        }
    )
