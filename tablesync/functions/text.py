"""Small expressions over names, lists and labels."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.model import VIEWER_PREFIX

# All Unicode white space; the ideographic space, U+3000, is the last of it.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip(text: Column) -> Column:
    """Trim white space of any kind, where `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def comma_list(text: Column) -> Column:
    """Split at commas and trim the pieces, keeping empty and repeated ones."""
    return F.transform(F.split(text, ","), strip)


def qualified_name(*parts: Column | str) -> Column:
    """Join columns into a qualified name."""
    return F.concat_ws(".", *parts)


def remove_viewer_prefix(name: Column) -> Column:
    """Remove the viewer prefix wherever it occurs in a name."""
    return F.replace(name, F.lit(VIEWER_PREFIX), F.lit(""))


def quoted_col(name: str) -> Column:
    """Select a column by its exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def render_template(template: str) -> Column:
    """Replace each `{name}` in a template with the value of that column."""
    parts = list(Formatter().parse(template))
    pattern = "".join(
        text.replace("%", "%%") + ("%s" if name else "") for text, name, *_ in parts
    )
    return F.format_string(pattern, *(name for _, name, *_ in parts if name))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the first label whose condition holds."""
    (label, condition), *others = cases.items()
    chain = F.when(condition, label)
    for label, condition in others:
        chain = chain.when(condition, label)
    return chain.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """List, in the given order, every label whose condition holds."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in cases.items()))
    )
