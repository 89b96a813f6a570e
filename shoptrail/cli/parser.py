"""The commands' arguments."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from inspect import getdoc

from shoptrail.catalog import JOBS, JOBS_BY_THEME, TOPIC_FEED_BUILDERS
from shoptrail.cli import commands
from shoptrail.functions.added_columns import COLUMN_TYPES, AddedColumn
from shoptrail.functions.time import MINUTE
from shoptrail.operators.windows import DEFAULT_WINDOWING


def _minutes(text: str) -> timedelta:
    return float(text) * MINUTE


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _added_column(text: str) -> AddedColumn:
    return AddedColumn(*text.split(":"))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_SETTING_ARG_KWARGS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_MINUTES_ARG_KWARGS = {"type": _minutes, "metavar": "MINUTES"}


def _topic_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help="a folder, or with --broker a topic name"
    )
    command.add_argument("--broker", help="Kafka bootstrap servers")
    command.add_argument(
        "--starting-offsets", help="earliest (default), latest, or JSON"
    )
    command.add_argument(
        "--kafka-option", help="passed to the Kafka connector", **_SETTING_ARG_KWARGS
    )
    command.add_argument(
        "--files-per-batch", type=int, help="paces the backlog of a folder"
    )


def _window_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--window",
        default=DEFAULT_WINDOWING.length,
        help="length",
        **_MINUTES_ARG_KWARGS,
    )
    command.add_argument(
        "--delay",
        default=DEFAULT_WINDOWING.delay,
        help="watermark",
        **_MINUTES_ARG_KWARGS,
    )


def _lakehouse_options(command: ArgumentParser) -> None:
    _topic_options(command)
    _window_options(command)
    command.add_argument(
        "--lakehouse", required=True, help="folder of the three layers"
    )
    command.add_argument(
        "--checkpoints", help="default: checkpoints in the lakehouse folder"
    )
    command.add_argument(
        "--add-column",
        type=_added_column,
        action="append",
        default=[],
        metavar="NAME:KEY.KEY:KIND",
        help=f"widens bronze; the kinds are {', '.join(COLUMN_TYPES)}",
    )


def _trigger_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--drain", action="store_true", help="stop once the backlog is done"
    )
    command.add_argument(
        "--batch-every",
        default=timedelta(),
        help="default: at once",
        **_MINUTES_ARG_KWARGS,
    )


def _feed_options(command: ArgumentParser) -> None:
    _trigger_options(command)
    command.add_argument(
        "--output", required=True, help="folder of the table and its checkpoint"
    )
    command.add_argument(
        "--copy", help="at the end, replace this plain copy of the table"
    )


def _format_help_section(title: str, entries: Mapping[str, Callable]) -> str:
    lines = (
        f"  {name}\n      {getdoc(entry).splitlines()[0]}"
        for name, entry in entries.items()
    )
    return "\n".join([f"{title}:", *lines])


def build_parser() -> ArgumentParser:
    """The parser of all commands. The chosen one's function is in ``run``."""
    parser = ArgumentParser(
        prog="shoptrail", description="A lakehouse for web shop events."
    )
    parser.add_argument("--conf", help="a Spark setting", **_SETTING_ARG_KWARGS)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        run: Callable, paths: Sequence[str], *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.replace("_", "-"),
            help=getdoc(run),
            description=getdoc(run),
            formatter_class=RawDescriptionHelpFormatter,
        )
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        for add_options in options:
            add_options(command)
        command.set_defaults(run=run)
        return command

    add(commands.publish, ["events"], _topic_options)
    stream = add(commands.stream, [], _lakehouse_options, _trigger_options)
    stream.add_argument(
        "--gold-every", help="also refresh gold this often", **_MINUTES_ARG_KWARGS
    )
    add(commands.recover, ["output"], _lakehouse_options, _trigger_options)
    gold = add(commands.gold, ["silver", "gold"])
    gold.add_argument(
        "--quarantine", metavar="PATH", help="set invalid silver rows aside here"
    )
    add(commands.check, ["table"]).add_argument("layer", choices=commands.CHECKS)
    add(commands.inspect, ["silver"])
    add(commands.open_windows, ["checkpoint"])
    add(commands.flow, ["events"], _lakehouse_options)

    add(commands.quarantine, ["accepted", "rejected"], _topic_options, _trigger_options)
    follow = add(commands.follow, [], _topic_options, _feed_options)
    follow.add_argument("feed", choices=TOPIC_FEED_BUILDERS, metavar="feed")
    follow.epilog = _format_help_section("feeds", TOPIC_FEED_BUILDERS)
    add(commands.follow_segments, ["bronze"], _topic_options, _feed_options)
    add(commands.follow_gold, ["silver"], _feed_options)

    add(commands.merge, ["bronze"], _topic_options)
    add(commands.compact, ["bronze", "copy"])
    add(commands.deduplicate, ["bronze", "copy", "quarantine"])
    add(commands.repair_categories, ["bronze", "copy"])
    erase = add(commands.erase, ["bronze"])
    erase.add_argument(
        "--cutoff", type=_instant, required=True, help="ISO-8601, by default in UTC"
    )
    add(commands.load_star, ["bronze", "star"])
    add(commands.backfill, ["bronze", "silver"], _window_options)
    add(commands.patch_silver, ["bronze", "silver", "copy"], _window_options)
    add(commands.export, ["silver", "copy"])

    add(commands.similar, ["vectors"]).add_argument("product", help="a product id")
    run = add(commands.run, ["data-dir"])
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--output", metavar="PATH", help="a new folder for the result")
    run.epilog = "\n\n".join(
        _format_help_section(theme, {job.__name__: job for job in jobs})
        for theme, jobs in JOBS_BY_THEME.items()
    )
    return parser
