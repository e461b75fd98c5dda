"""Run-time reports of recorded solver runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_runs(run_times: DataFrame) -> DataFrame:
    """Per (dataset, solver, n_threads) the latest run with a recorded time."""
    return (run_times.where(F.col("seconds").isNotNull())
            .groupBy("dataset", "solver", "n_threads")
            .agg(F.max_by("seconds", "run_at").alias("seconds")))


def speedup_report(run_times: DataFrame, max_threads: int = 10) -> DataFrame:
    """Speedup over the one-thread run for thread counts 1..max_threads.

    The baseline is a join with the one-thread rows, not a window, so a
    setting's group never has to sit in one task.
    """
    runs = latest_runs(run_times).where(F.col("n_threads").between(1, max_threads))
    base = (runs.where(F.col("n_threads") == 1)
            .select("dataset", "solver", F.col("seconds").alias("baseline")))
    return (runs.join(base, ["dataset", "solver"], "left")
            .select("dataset", "solver", F.col("n_threads").cast("int"), "seconds", "baseline",
                    (F.col("baseline") / F.col("seconds")).alias("speedup")))


def speedup_of_files(times: DataFrame) -> DataFrame:
    """Speedup over one thread beside each dataset's size, for the rows of timing files.

    It is null without a time for one thread and for runs of no measurable time.
    """
    return times.select("solver", "dataset", "nodes", "edges", "density", "n_threads", "seconds",
                        F.when(F.col("seconds") != 0, F.col("one_thread") / F.col("seconds")).alias("speedup"))
