"""``python -m lanecost.llm QUERY DATA_DIR OUTPUT`` runs a corpus query and writes its result as Parquet."""

import argparse

from lanecost.llm import queries
from lanecost.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.quality_grades,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.source_mix,
    queries.piece_round_trip,
    queries.formatted_conversations,
    queries.archive_round_trip,
    queries.approximate_neighbours,
    queries.exact_neighbours,
)


def main() -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="lanecost.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder of <table>.parquet inputs")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](
        build_session(args.master), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
