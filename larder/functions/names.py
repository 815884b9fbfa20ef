"""Extract a single product name from the localised name formats used in source exports."""

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from larder.functions.json_text import (
    is_json,
    json_string,
    starts_with_bracket,
    parse_document,
    parse_element,
)

# Languages in order of preference; "main" is the language of the product label.
PREFERRED_LANGUAGES = ("main", "en")


def name_from_list(entries: str) -> str:
    """Return the first non-empty text in ``{lang, text}`` entries, preferred languages first."""
    predicates = [
        f"entry.lang = '{language}' AND entry.text != ''"
        for language in PREFERRED_LANGUAGES
    ]
    candidates = [
        f"get(filter({entries}, entry -> {predicate}), 0).text"
        for predicate in [*predicates, "entry.text != ''"]
    ]
    return f"coalesce({', '.join(candidates)})"


def name_from_map(column: str) -> str:
    """Return the value of the ``text`` key if present, otherwise that of a preferred language."""
    language_exprs = ", ".join(
        f"try_element_at({column}, '{language}')" for language in PREFERRED_LANGUAGES
    )
    return f"if(map_contains_key({column}, 'text'), {column}['text'], coalesce({language_exprs}))"


def name_from_struct(column: str, fields: list[str]) -> str:
    """Return the struct's ``text`` field if present, otherwise a preferred language's field."""
    name_fields = (
        ["text"]
        if "text" in fields
        else [name for name in PREFERRED_LANGUAGES if name in fields]
    )
    candidates = [f"{column}.{field}" for field in name_fields]
    return f"string(coalesce({', '.join([*candidates, 'NULL'])}))"


def name_from_text(text: str, *, keep_scalars: bool = False) -> str:
    """Extract the name from a JSON array or object, or return a plain-text name unchanged.

    A name that is itself a JSON scalar, such as ``1664``, is null unless ``keep_scalars`` is set.
    """
    elements = parse_document(text, "array<string>")
    objects = f"transform({elements}, raw -> {parse_element('raw', 'lang variant, text variant')})"
    typed_entry = f"named_struct('lang', {json_string('item.lang')}, 'text', {json_string('item.text')})"
    from_list = _bind(
        f"transform({objects}, item -> {typed_entry})", "items", name_from_list("items")
    )

    members = parse_document(
        text, ", ".join(f"{key} variant" for key in ("text", *PREFERRED_LANGUAGES))
    )
    language_exprs = ", ".join(
        json_string(f"members.{language}") for language in PREFERRED_LANGUAGES
    )
    has_text = f"array_contains(json_object_keys({text}), 'text')"
    name_expr = (
        f"if({has_text}, {json_string('members.text')}, coalesce({language_exprs}))"
    )
    from_object = _bind(members, "members", name_expr)
    return (
        f"CASE WHEN NOT {is_json(text)} THEN {text} "
        f"WHEN {starts_with_bracket(text, '[')} THEN {from_list} "
        f"WHEN {starts_with_bracket(text, '{')} THEN {from_object} "
        f"ELSE {text if keep_scalars else 'NULL'} END"
    )


def preferred_name(
    column: str, data_type: DataType, *, keep_scalars: bool = False
) -> str:
    """Extract the preferred name from a column of any supported type."""
    if isinstance(data_type, ArrayType):
        return name_from_list(column)
    if isinstance(data_type, MapType):
        return name_from_map(column)
    if isinstance(data_type, StructType):
        return name_from_struct(column, data_type.fieldNames())
    return name_from_text(f"string({column})", keep_scalars=keep_scalars)


def _bind(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
