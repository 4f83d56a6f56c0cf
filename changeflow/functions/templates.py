"""Key and field templates for key-value views: ``prefix:${column}...``.

A template is parsed once, on the driver, into one ``concat`` expression, so
rendering runs as a built-in expression over the whole DataFrame.  Text may
appear anywhere around and between ``${column}`` references.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_REF = re.compile(r"\$\{([^}]*)\}")


class TemplateError(ValueError):
    """A template is blank or refers to an unknown column."""


def template_parts(template: str) -> list[tuple[str, str]]:
    """Split a template into ``("text", s)`` and ``("column", name)`` parts."""
    if template is None or not template.strip():
        raise TemplateError("template is blank")
    parts, pos = [], 0
    for match in _REF.finditer(template):
        if match.start() > pos:
            parts.append(("text", template[pos:match.start()]))
        parts.append(("column", match.group(1).strip()))
        pos = match.end()
    if pos < len(template):
        parts.append(("text", template[pos:]))
    return parts


def template_columns(template: str) -> list[str]:
    return [value for kind, value in template_parts(template) if kind == "column"]


def check_template(template: str, columns: list[str]) -> None:
    """Fail before any work starts if the template is blank or names an unknown column."""
    known = set(columns)
    missing = [c for c in template_columns(template) if c not in known]
    if missing:
        raise TemplateError(f"template {template!r} refers to unknown columns {missing}")


def as_text(col: Column) -> Column:
    """A value as store text: numbers in plain decimal, strings unchanged."""
    return col.cast("string")


def render(template: str, columns: list[str] | None = None) -> Column:
    """The rendered template as a string Column; NULL if a referenced value is NULL."""
    if columns is not None:
        check_template(template, columns)
    pieces = [F.lit(value) if kind == "text" else as_text(F.col(value))
              for kind, value in template_parts(template)]
    return pieces[0] if len(pieces) == 1 else F.concat(*pieces)


def null_reference(template: str) -> Column:
    """True when any value the template refers to is NULL."""
    cond = F.lit(False)
    for name in template_columns(template):
        cond = cond | F.col(name).isNull()
    return cond
