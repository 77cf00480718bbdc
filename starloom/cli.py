"""The command line: ``python -m starloom WAREHOUSE COMMAND ...``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from starloom.analytics.integrity import find_violations
from starloom.jobs import catalog, load
from starloom.jobs.audit import audit_load
from starloom.jobs.slicing import export_flat_sales, slice_warehouse
from starloom.operators.files import FILE_MEASURES
from starloom.operators.hierarchy import Hierarchy
from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from starloom.streaming.inbox import watch_inbox
from starloom.streaming.runner import Schedule

Arguments = argparse.Namespace

LOAD_FLAGS = {
    "strict": "refuse a batch that has any faulty record",
    "every_price_change": "also make a version when a price returns to an earlier value",
    "repair_addresses": "replace a garbled address by the stored street, if just one fits it",
}


def load_files(warehouse: Warehouse, args: Arguments) -> None:
    """Load CSV files, or folders of them, as one batch."""
    report = load.load_csv_files(
        warehouse.spark, args.paths, warehouse.folder, _build_load_options(args)
    )
    files = report.files.count()
    facts = report.facts.count()
    cube = "has rows" if report.cube_has_rows else "is empty"
    print(f"{files} files loaded, {facts} facts added; the cube {cube}.")
    report.files.select("file_name", *FILE_MEASURES).show(args.rows, truncate=False)
    if args.clear:
        clear(warehouse, args)


def resume(warehouse: Warehouse, args: Arguments) -> None:
    """Finish a stopped load from its cleaned stage."""
    print(
        f"{load.load_cleaned(warehouse, _build_load_options(args)).count()} facts added by the batch."
    )


def watch(warehouse: Warehouse, args: Arguments) -> None:
    """Load each new upload-<number> folder of an inbox."""
    schedule = Schedule(f"{warehouse.folder}/inbox_progress", args.every)
    watch_inbox(
        warehouse, args.inbox, schedule, _build_load_options(args)
    ).awaitTermination()


def audit(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Count and log where the rows of the latest load of files went."""
    return audit_load(warehouse, warehouse.landing.read().filter("NOT is_malformed"))


def slice_cube(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store a slice of the cube in the table sliced_cube."""
    cells = slice_warehouse(warehouse, args.time, args.location, args.product)
    return warehouse.sliced_cube.replace(cells)


def members(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """List members of a hierarchy by node and level."""
    if args.hierarchy == "time":
        return Hierarchy.of_time(warehouse.periods.read()).select(args.node, args.grain)
    return Hierarchy.of_locations(warehouse.locations.read()).select(
        args.node, args.grain
    )


def change_price(warehouse: Warehouse, args: Arguments) -> None:
    """Give a product a new price."""
    catalog.change_price(warehouse, args.name, args.price, args.at)


def add_product(warehouse: Warehouse, args: Arguments) -> None:
    """Add a product."""
    catalog.add_product(warehouse, args.name, args.price, args.at)


def correct_price(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite the price of a retired version."""
    catalog.correct_price(warehouse, args.key, args.price)


def check(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """List broken links and version rules."""
    star = (warehouse.products, warehouse.locations, warehouse.periods, warehouse.facts)
    return find_violations(*(table.read() for table in star))


def export(warehouse: Warehouse, _: Arguments) -> None:
    """Write all sales as one wide table, split by month, and print its folder."""
    print(export_flat_sales(warehouse))


def sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    warehouse.register_views()
    return warehouse.spark.sql(args.query)


def reset(warehouse: Warehouse, _: Arguments) -> None:
    """Empty the star schema and the cube."""
    warehouse.reset()


def clear(warehouse: Warehouse, _: Arguments) -> None:
    """Empty the batch tables, and print the folders of earlier runs that may now be removed."""
    warehouse.clear_batch()
    for folder in warehouse.free():
        print(folder)


def compact(warehouse: Warehouse, _: Arguments) -> None:
    """Rewrite the many small files that frequent loads leave behind."""
    for table in warehouse.tables().values():
        table.compact()


def superseded(warehouse: Warehouse, _: Arguments) -> None:
    """Print the folders that no table reads any more."""
    for folder in warehouse.superseded():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run a sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    parser.add_argument("warehouse", help="the warehouse's folder")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(name: str, run: Callable, *flags: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for flag in flags:
            option = f"--{flag.replace('_', '-')}"
            sub.add_argument(option, action="store_true", help=LOAD_FLAGS[flag])
        return sub

    sub = command("load", load_files, *LOAD_FLAGS)
    sub.add_argument("paths", nargs="+")
    sub.add_argument(
        "--clear", action="store_true", help="afterwards remove this load's stages"
    )
    command("resume", resume, "every_price_change")

    sub = command("watch", watch, *LOAD_FLAGS)
    sub.add_argument("inbox")
    sub.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    sub = command("slice", slice_cube)
    for option in ("--time", "--location", "--product"):
        sub.add_argument(option, metavar="ID")

    sub = command("members", members)
    sub.add_argument("hierarchy", choices=["time", "location"])
    sub.add_argument("--node", metavar="ID")
    sub.add_argument(
        "--grain", type=int, help="the level wanted; 0 for days or streets"
    )

    for sub in (
        command("change-price", change_price),
        command("add-product", add_product),
    ):
        sub.add_argument("name")
        sub.add_argument("price", type=_price)
        sub.add_argument(
            "--at", type=datetime.fromisoformat, help="when it takes effect"
        )
    sub = command("correct-price", correct_price)
    sub.add_argument("key")
    sub.add_argument("price", type=_price)

    command("sql", sql).add_argument("query")
    for run in (audit, check, export, reset, clear, compact, superseded):
        command(run.__name__, run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = args.run(Warehouse(build_session(args.master), args.warehouse), args)
    except (ValueError, FileNotFoundError, AnalysisException) as refusal:
        print(f"error: {refusal}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _build_load_options(args: Arguments) -> load.LoadOptions:
    return load.LoadOptions(**{flag: getattr(args, flag, False) for flag in LOAD_FLAGS})


def _price(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a price: {text}") from None
