"""Convert between MARC records and MARC-in-JSON, which is stored as a single-record array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.parsing import STRICT_JSON, is_complete_json
from shelfwork.functions.text import null_to_empty

_OUTLINE_SCHEMA = "leader string, fields array<string>"
_DATA_FIELD_SCHEMA = "ind1 string, ind2 string, subfields array<map<string,string>>"


def _to_numbered_json(field: Column, content: Column) -> Column:
    field_json = F.to_json(
        F.create_map(null_to_empty(field["tag"]), content),
        {"ignoreNullFields": "false"},
    )
    return F.struct(field["field_no"].alias("field_no"), field_json.alias("json"))


def _data_field_content(field: Column) -> Column:
    subfields = F.transform(
        field["subfields"],
        lambda subfield: F.create_map(
            null_to_empty(subfield["code"]), subfield["value"]
        ),
    )
    return F.struct(
        field["ind1"].alias("ind1"),
        field["ind2"].alias("ind2"),
        subfields.alias("subfields"),
    )


def to_marc_json(record: Column) -> Column:
    """Serialize a record to MARC-in-JSON. A null tag or code becomes an empty string key."""
    control_fields = F.transform(
        record["control_fields"], lambda field: _to_numbered_json(field, field["value"])
    )
    data_fields = F.transform(
        record["data_fields"],
        lambda field: _to_numbered_json(field, _data_field_content(field)),
    )
    # Control and data fields have different schemas, so combine them as JSON strings.
    fields = F.array_join(
        F.sort_array(F.concat(control_fields, data_fields))["json"], ","
    )
    leader = F.to_json(F.create_map(F.lit("leader"), record["leader"]))
    return F.concat(
        F.lit("["),
        F.rtrim(leader, F.lit("}")),
        F.lit(',"fields":['),
        fields,
        F.lit("]}]"),
    )


def extract_record_object(marc_json: Column | str) -> Column:
    """Return the first element of a complete JSON array as single-line JSON.

    Returns null if the input is not a complete array or its first element is not an object.
    """
    starts_with_object = F.regexp_like(marc_json, F.lit(r"\A\s*\[\s*\{"))
    items = F.from_json(marc_json, "array<string>", STRICT_JSON)
    return F.when(starts_with_object & is_complete_json(marc_json), F.get(items, 0))


def parse_record_outline(record_json: Column | str) -> Column:
    """Parse a record object into `leader` and `fields` (JSON strings, or null if not an array)."""
    return F.from_json(record_json, _OUTLINE_SCHEMA)


def parse_field_entries(outline: Column) -> Column:
    """Parse an outline's fields into (key, value) entries of the tag and its text or JSON."""
    field_maps = F.transform(
        outline["fields"], lambda text: F.from_json(text, "map<string,string>")
    )
    return _entries(field_maps)


def _entries(maps: Column) -> Column:
    return F.flatten(
        F.transform(F.array_compact(maps), lambda mapping: F.map_entries(mapping))
    )


def from_marc_json(leader: Column, entries: Column) -> Column:
    """Build a record struct from a leader and the output of `parse_field_entries`.

    The result matches what `marc.parse_marcxml` returns for the same record.
    """

    def parse_entry(entry: Column, index: Column) -> Column:
        is_object = entry["value"].startswith('{"') | (entry["value"] == "{}")
        content = F.when(is_object, F.from_json(entry["value"], _DATA_FIELD_SCHEMA))
        return F.struct(
            (index + 1).alias("field_no"),
            entry["key"].alias("tag"),
            entry["value"].alias("value"),
            content.alias("content"),
        )

    def build_data_field(field: Column) -> Column:
        content = field["content"]
        subfields = _entries(F.coalesce(content["subfields"], F.array()))
        return F.struct(
            field["field_no"].alias("field_no"),
            field["tag"].alias("tag"),
            content["ind1"].alias("ind1"),
            content["ind2"].alias("ind2"),
            subfields.cast("array<struct<code:string,value:string>>").alias(
                "subfields"
            ),
        )

    def build_record(fields: Column) -> Column:
        control_fields = F.filter(fields, lambda field: field["content"].isNull())
        data_fields = F.filter(fields, lambda field: field["content"].isNotNull())
        return F.struct(
            leader.alias("leader"),
            F.transform(
                control_fields, lambda field: field.dropFields("content")
            ).alias("control_fields"),
            F.transform(data_fields, build_data_field).alias("data_fields"),
        )

    # A single-element array binds the fields to a lambda variable, so they are parsed only once.
    return F.get(
        F.transform(F.array(F.transform(entries, parse_entry)), build_record), 0
    )
