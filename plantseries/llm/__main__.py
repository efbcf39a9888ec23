"""Run one corpus job and store its result: ``python -m plantseries.llm JOB DATA_DIR OUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from plantseries.llm.jobs import JOBS
from plantseries.session import session_builder
from plantseries.sources.outputs import create_output_version


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its files and result under the output directory, and print the result path."""
    jobs = {job.__name__: job for job in JOBS}
    description = "\n".join(
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="plantseries.llm",
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the names above"
    )
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument("output_dir", help="folder for the job's files and its result")
    options = parser.parse_args(argv)

    spark = session_builder().getOrCreate()
    job = jobs[options.job]
    kwargs = (
        {"output_dir": options.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, options.data_dir, **kwargs)
    with create_output_version(
        spark, options.output_dir, f"results/{options.job}"
    ) as output_path:
        result_df.write.parquet(output_path)
    print(output_path)


if __name__ == "__main__":
    main()
