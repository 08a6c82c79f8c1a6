"""CLI: ``python -m shelflift JOB SOURCE_DIR [options]``. Options are generated from each job's keyword parameters."""

import argparse
import inspect
import logging
import types
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin, get_type_hints

from shelflift.errors import ShelfliftError
from shelflift.functions.dates import DayRange
from shelflift.jobs import Job, discover_jobs
from shelflift.session import build_session

log = logging.getLogger(__name__)

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_OPTION_HELP = {
    "days": "one day, or the first and the last day, as yyyy-mm-dd",
    "warehouse_dir": "where tables, models and progress are kept; without it they last for this run only",
    "layers_dir": "a warehouse whose stored tables serve as input in place of the sources",
    "history": "limit reports that are derived from the sources to these days; by default they see whole periods",
    "delivery": "a name for the folder's files; loading it again replaces all that it brought before",
    "window_length": "for how many days a campaign's effect is followed, its own last day included",
    "campaign_ids": "the campaigns to work on; all by default",
}


class _DateRangeAction(argparse.Action):
    def __call__(
        self,
        parser: argparse.ArgumentParser,
        namespace: Any,
        days: Any,
        option_string: Any = None,
    ) -> None:
        if len(days) > 2 or days[0] > days[-1]:
            parser.error(f"{option_string} takes one day, or a first and a last day")
        setattr(namespace, self.dest, DayRange(days[0], days[-1]))


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, types.UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is DayRange:
        return {
            "action": _DateRangeAction,
            "nargs": "+",
            "type": date.fromisoformat,
            "metavar": "DAY",
        }
    if get_origin(annotation) is Collection:
        return {"nargs": "*", **_get_argument_kwargs(get_args(annotation)[0])}
    return {"type": _TYPE_PARSERS.get(annotation, annotation)}


def _get_keyword_params(job: Job) -> Iterator[inspect.Parameter]:
    """Yield the job's keyword-only parameters, including those declared via ``**options: Unpack[...]``."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            yield parameter
        elif parameter.kind is parameter.VAR_KEYWORD:
            for name, annotation in get_type_hints(
                get_args(parameter.annotation)[0]
            ).items():
                yield inspect.Parameter(
                    name, parameter.KEYWORD_ONLY, default=None, annotation=annotation
                )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("source_dir", help="the folder of the input")
    for parameter in _get_keyword_params(job):
        required = parameter.default is parameter.empty
        default_help = (
            ""
            if required or parameter.default is None
            else f" (default: {parameter.default})"
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=_OPTION_HELP.get(parameter.name, "") + default_help,
            **_get_argument_kwargs(parameter.annotation),
        )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave out under spark-submit",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelflift", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job from ``jobs`` (default: the retail jobs). Return exit code 1 on invalid input or a failed write."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, output, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelflift").setLevel(logging.INFO)
    try:
        result = job(build_session(master), options.pop("source_dir"), **options)
    except ShelfliftError as error:
        log.error("%s", error)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=40)
    return 0
