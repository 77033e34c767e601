"""Command line: ``python -m reviewlens <command> ...`` (or through spark-submit).

Commands:

* ``report <name> <input> <output>``: one of the six written reports from a
  Parquet line table to a new text folder (fails if the folder exists).
* ``ingest <epoch|iso> <input> <output>``: typed rows and quarantine tables.
* ``staged-pairs <input> <staging> <output>``: the two-stage pair report,
  safe to rerun after a stop.
  With ``--text`` as the first argument, ``input`` of these three is a raw
  export file or a folder of them instead of a Parquet line table.
* ``show <job> <tables_dir>``: run any catalog job and print a few rows.
"""

from __future__ import annotations

import sys

from reviewlens.catalog import JOBS
from reviewlens.plans.epoch import run_staged_pair_report
from reviewlens.plans.report_lines import REPORT_JOBS, run_report
from reviewlens.session import build_session
from reviewlens.sources.ingest import ingest, parse_lines
from reviewlens.sources.lines import read_lines


def main(argv: list[str]) -> int:
    text = argv[:1] == ["--text"]
    argv = argv[text:]
    if len(argv) < 2:
        print(__doc__, file=sys.stderr)
        return 2
    command, args = argv[0], argv[1:]
    spark = build_session()
    if command == "report" and len(args) == 3 and args[0] in REPORT_JOBS:
        run_report(spark, args[0], read_lines(spark, args[1], text), args[2])
    elif command == "ingest" and len(args) == 3:
        ingest(spark, args[1], args[2], args[0], text=text)
    elif command == "staged-pairs" and len(args) == 3:
        reviews = parse_lines(read_lines(spark, args[0], text))
        run_staged_pair_report(spark, reviews, args[1], args[2])
    elif command == "show" and len(args) == 2 and args[0] in JOBS:
        JOBS[args[0]](spark, args[1]).show(20, truncate=False)
    else:
        print(__doc__, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
