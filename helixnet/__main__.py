"""Command line: ``python -m helixnet annotate ...`` runs the gene ETL over files;
``python -m helixnet query NAME TABLES_DIR OUTPUT`` runs a named query and writes its rows as Parquet."""

from __future__ import annotations

import argparse
import sys

from helixnet.plans import catalog, export, genes, maintenance, network, notifications, runs, search, streams

MODULES = (genes, catalog, runs, network, maintenance, notifications, search, export, streams)


def named_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="helixnet")
    sub = parser.add_subparsers(dest="command", required=True)
    a = sub.add_parser("annotate", help="gene ETL: genes CSV + annotations TSV -> reports")
    a.add_argument("--genes", required=True, help="comma-separated genes file (with header)")
    a.add_argument("--annotations", required=True, help="tab-separated annotations file (with header)")
    a.add_argument("--output", required=True, help="new folder for the reports")
    a.add_argument("--single-line", action="store_true", help="no quoted field holds a line break: read large files in parts")
    q = sub.add_parser("query", help="run a named query over a folder of tables")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("output", help="new folder for the result rows (Parquet)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from helixnet.session import build_session

    spark = build_session(args.master)
    if args.command == "annotate":
        out = genes.annotate_gene_files(spark, args.genes, args.annotations, args.output, not args.single_line)
        for row in out["audit"].collect():
            print(f"{row.input}: unique {row.unique_rows}, duplicate {row.duplicate_rows}")
    else:
        named_query(args.name)(spark, args.tables_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
