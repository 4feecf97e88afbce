"""DuckDB reference queries, written independently of the Spark jobs so that the results can be cross-checked.

Each query is a `.sql` template named after its job and stored next to the job's code. It reads input tables by name.
In a template, `{{name}}` expands to a value from `DEFAULT_SQL_PARAMS` or to another query, and `{{name a=b}}` expands
to that query with `a` replaced throughout by the value or query `b`.
"""

import re
from functools import cache
from pathlib import Path

from runrate.keys import COHORT_KEYS, TERM_KEYS

DEFAULT_SQL_PARAMS = {
    "run_date": "2025-10-17",
    "every_snapshot": "false",
    "last_actual": "2025-09-01",
    "loss_percent": "80",
    "tail_months": "24",
    "unplanned_price": "GBP99.00",
    "withdraw": "false",
    "traffic": "traffic_plan",
    "cvr": "channel_cvr",
    "share": "channel_share",
    "uplift": "signup_uplift",
    "use_uplift": "false",
    "use_plan": "true",
    "extra_key": "",
    "term_key": ", ".join(TERM_KEYS),
    "cohort_key": ", ".join(COHORT_KEYS),
}

_PLACEHOLDER = re.compile(r"\{\{(.+?)\}\}", re.DOTALL)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_reference_sql(name: str) -> bool:
    """Return whether a job has a reference query. Jobs based on sampling, sketches or model fitting have none."""
    return name in _files()


def render_reference_sql(name: str, /, **params: str) -> str:
    """Render a job's reference query, with `params` overriding the default SQL parameters."""
    params = DEFAULT_SQL_PARAMS | params

    def expand_placeholder(match: re.Match) -> str:
        target, *pairs = match[1].split()
        target = params.get(target, target)
        if target not in _files():
            return target
        return f"(\n{render_reference_sql(target, **params | dict(pair.split('=') for pair in pairs))})"

    return _PLACEHOLDER.sub(
        expand_placeholder, _files()[name].read_text(encoding="utf-8")
    )
