"""Parse MARC records and extract their text fields.

A record is a struct matching `RECORD_SCHEMA`. Fields and subfields are arrays because both are
repeatable and their order matters. `field_no` is the 1-based position across control and data
fields.
"""

from collections.abc import Collection, Mapping
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.parsing import parse_documents
from shelfwork.functions.text import normalize_terms, squeeze, strip_punct

RECORD_SCHEMA = (
    "struct<leader:string,"
    "control_fields:array<struct<field_no:int,tag:string,value:string>>,"
    "data_fields:array<struct<field_no:int,tag:string,ind1:string,ind2:string,"
    "subfields:array<struct<code:string,value:string>>>>>"
)

# MARC 21 subject access fields, including local fields.
SUBJECT_TAGS = tuple(
    "600 610 611 630 648 650 651 653 654 655 656 657 658 662 690 691 696 697 698 699".split()
)

# Note fields used by the standard load, mapped to the subfield codes to extract.
NOTE_CODES = {
    "500": "a",
    "502": "abcgo",
    "505": "agrt",
    "508": "a",
    "511": "a",
    "515": "a",
    "518": "a",
}

# Extended set of note fields, mapped to the subfield codes to extract.
EXTENDED_NOTE_CODES = {
    "500": "a",
    "508": "a",
    "511": "a",
    "515": "a",
    "518": "a",
    "521": "ab",
    "530": "abcd",
    "533": "abcdefmn",
    "534": "pabcefklmnt",
    "538": "aiu",
    "546": "ab",
    "550": "a",
    "586": "a",
    "588": "a",
}


def _parse_xml(document: str) -> Element | None:
    """Parse XML without namespaces, since records split from a file lose prefix declarations."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.buffer_text = True
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _get_element_text(element: Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""


def _record(document: str) -> tuple | None:
    root = _parse_xml(document)
    if root is None:
        return None
    leader, control_fields, data_fields = None, [], []
    for field in root:
        local_name = field.tag.rpartition(":")[2]
        field_no = len(control_fields) + len(data_fields) + 1
        if local_name == "datafield":
            subfields = [
                (child.get("code"), _get_element_text(child))
                for child in field
                if child.tag.rpartition(":")[2] == "subfield"
            ]
            indicators = field.get("ind1"), field.get("ind2")
            data_fields.append((field_no, field.get("tag"), *indicators, subfields))
        elif local_name == "controlfield":
            control_fields.append(
                (field_no, field.get("tag"), _get_element_text(field))
            )
        elif local_name == "leader" and leader is None:
            leader = _get_element_text(field)
    return leader, control_fields, data_fields


def parse_marcxml(document: Column | str) -> Column:
    """Parse a MARCXML `record` element into a record struct, or null if it is malformed.

    `from_xml` would lose data: it drops blank values and the text before a comment, and it does
    not preserve the relative order of control and data fields.
    """
    return parse_documents(document, _record, RECORD_SCHEMA)


def is_well_formed(document: Column | str) -> Column:
    """Check whether `parse_marcxml` can parse a document, without the cost of returning it."""
    return parse_documents(
        document, lambda text: _parse_xml(text) is not None, "boolean"
    )


def _find_first_entry(entries: Column, key: str, value: str) -> Column:
    return F.get(entries, (F.array_position(entries[key], value) - 1).cast("int"))


def first_subfield(field: Column, code: str) -> Column:
    """Return the value of the first subfield with the given code, or null if there is none."""
    return _find_first_entry(field["subfields"], "code", code)["value"]


def first_field(record: Column, tag: str) -> Column:
    """Return the first data field with the given tag, or null if there is none."""
    return _find_first_entry(record["data_fields"], "tag", tag)


def filter_fields_by_tag(record: Column, tags: Collection[str]) -> Column:
    """Return the data fields whose tag is in `tags`, in record order."""
    return F.filter(record["data_fields"], lambda field: field["tag"].isin(list(tags)))


def _get_subfield_values(subfields: Column, codes: str) -> Column:
    matching = F.filter(
        subfields, lambda subfield: subfield["code"].rlike(rf"\A[{codes}]\z")
    )
    return matching["value"]


def subfield_values(record: Column, tags: Collection[str], codes: str) -> Column:
    """Return all subfield values matching `tags` and `codes` (a character class such as `a-z`)."""
    return _get_subfield_values(
        F.flatten(filter_fields_by_tag(record, tags)["subfields"]), codes
    )


def marc_control(record: Column, tag: str = "001") -> Column:
    """Return the first control field value for `tag`, or null. 001 is the control number."""
    return _find_first_entry(record["control_fields"], "tag", tag)["value"]


def is_deleted(record: Column) -> Column:
    """Check whether the leader marks the record as deleted. Never returns null."""
    return F.substring(record["leader"], 6, 1).eqNullSafe("d")


def marc_title(record: Column) -> Column:
    """Return $a of the first 245, with $b appended if both are non-empty; null if $a is missing."""
    field = first_field(record, "245")
    title = first_subfield(field, "a")
    remainder = first_subfield(field, "b")
    both_non_empty = (title != "") & (remainder != "")
    return F.when(both_non_empty, F.concat_ws(" ", title, remainder)).otherwise(title)


def marc_subjects(record: Column, tags: Collection[str] = SUBJECT_TAGS) -> Column:
    """Return the $a-$z values of all subject fields. Numeric subfields hold links, not text."""
    return subfield_values(record, tags, "a-z")


def subject_headings(record: Column, tags: Collection[str] = SUBJECT_TAGS) -> Column:
    """Return distinct subject headings, joining each field's normalized subfields with ` -- `."""

    def build_heading(field: Column) -> Column:
        values = _get_subfield_values(field["subfields"], "a-z")
        parts = F.transform(values, lambda value: squeeze(F.lower(strip_punct(value))))
        return F.array_join(F.array_remove(parts, ""), " -- ")

    return F.array_distinct(
        F.array_remove(
            F.transform(filter_fields_by_tag(record, tags), build_heading), ""
        )
    )


def marc_notes(record: Column, note_codes: Mapping[str, str] = NOTE_CODES) -> Column:
    """Return the first value of each code in the first field of each tag, in `note_codes` order.

    A missing code yields a null element; a missing tag yields no elements.
    """

    def extract_notes(tag: str, codes: str) -> Column:
        field = first_field(record, tag)
        values = F.array(*(first_subfield(field, code) for code in codes))
        return F.when(field.isNotNull(), values).otherwise(F.array())

    empty_array = F.array().cast("array<string>")
    return F.concat(
        empty_array, *(extract_notes(tag, codes) for tag, codes in note_codes.items())
    )


def note_fields(
    record: Column, note_codes: Mapping[str, str] = EXTENDED_NOTE_CODES
) -> Column:
    """Return a (tag, note) struct per non-empty note field, including repeats, in record order."""
    codes_by_tag = F.create_map(
        *(F.lit(item) for pair in note_codes.items() for item in pair)
    )

    def build_note(field: Column) -> Column:
        codes = F.try_element_at(codes_by_tag, field["tag"])
        matching = F.filter(
            field["subfields"],
            lambda subfield: (F.length(subfield["code"]) == 1)
            & codes.contains(subfield["code"]),
        )
        text = F.array_join(F.array_remove(matching["value"], ""), " ")
        return F.struct(field["tag"].alias("tag"), text.alias("note"))

    notes = F.transform(filter_fields_by_tag(record, note_codes), build_note)
    return F.filter(notes, lambda entry: entry["note"] != "")


def cleaned_text_lists(
    record: Column,
    subject_tags: Collection[str] = SUBJECT_TAGS,
    note_codes: Mapping[str, str] = NOTE_CODES,
) -> list[Column]:
    """Build the normalized `titles`, `subjects` and `notes` columns of a bibliographic table."""
    return [
        normalize_terms(F.array(marc_title(record))).alias("titles"),
        normalize_terms(marc_subjects(record, subject_tags)).alias("subjects"),
        normalize_terms(marc_notes(record, note_codes)).alias("notes"),
    ]
