"""Run a corpus operator on the tables in a data directory: `python -m txnsieve.llm NAME --data D --output O`."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from txnsieve.llm import queries
from txnsieve.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.predicted_languages,
        queries.secret_findings,
        queries.deduplicated_lines,
        queries.duplicate_classes,
        queries.document_sketches,
        queries.benchmark_leaks,
        queries.document_token_counts,
        queries.packed_sequences,
        queries.token_file_index,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(f"  {name:<23}{job.__doc__}" for name, job in JOBS.items())
    parser = ArgumentParser(
        prog="python -m txnsieve.llm",
        epilog=jobs_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the result"
    )
    args = parser.parse_args(argv)
    JOBS[args.name](build_session(args.name), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
