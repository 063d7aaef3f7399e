"""Builders for small test documents. All names, URLs and text are synthetic."""

from datetime import UTC, datetime, timedelta

OAI = "http://www.openarchives.org/OAI/2.0/"
OAI_DC = "http://www.openarchives.org/OAI/2.0/oai_dc/"
DC = "http://purl.org/dc/elements/1.1/"
LEADER = "00000nam a2200000 a 4500"
DELETED_LEADER = "00000dam a2200000 a 4500"


def at(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def dc_record(
    identifier="r", datestamp="2024-01-01", fields=None, deleted=False, more=""
):
    status = ' status="deleted"' if deleted else ""
    datestamp_xml = "" if datestamp is None else f"<datestamp>{datestamp}</datestamp>"
    dc_xml = f'<oai_dc:dc xmlns:oai_dc="{OAI_DC}" xmlns:dc="{DC}">{fields}</oai_dc:dc>'
    metadata = "" if fields is None else f"<metadata>{dc_xml}</metadata>"
    header = (
        f"<header{status}><identifier>{identifier}</identifier>{datestamp_xml}</header>"
    )
    return f'<record xmlns="{OAI}">{header}{metadata}{more}</record>'


def dc_record_with_title(identifier, title, datestamp="2024-01-01"):
    return dc_record(identifier, datestamp, f"<dc:title>{title}</dc:title>")


def oai_page(*records, token=None, size=None):
    size_attr = "" if size is None else f' completeListSize="{size}"'
    token_xml = (
        ""
        if token is None
        else f"<resumptionToken{size_attr}>{token}</resumptionToken>"
    )
    return f'<OAI-PMH xmlns="{OAI}"><ListRecords>{"".join(records)}{token_xml}</ListRecords></OAI-PMH>'


def oai_error(code):
    return f'<OAI-PMH xmlns="{OAI}"><error code="{code}">Sorry</error></OAI-PMH>'


def envelope(envelope_id, record_id, document, set_id="maps", hours=None):
    return (
        envelope_id,
        at(envelope_id if hours is None else hours),
        (record_id, set_id, document),
        None,
        None,
    )


def guide_html(main="text", header="head", subject=None, description=None):
    meta_tags = {"DC.Subject": subject, "DC.Description": description}
    regions = {"s-lg-guide-header-info": header, "s-lg-guide-main": main}
    head = "".join(
        f'<meta name="{k}" content="{v}">'
        for k, v in meta_tags.items()
        if v is not None
    )
    body = "".join(
        f'<div id="{k}">{v}</div>' for k, v in regions.items() if v is not None
    )
    return f"<html><head>{head}</head><body>{body}</body></html>"


def guide_page(row_id, content, page_id=None, guide_id=1, site="a.example", hours=None):
    page_fields = guide_id, "Guide", row_id if page_id is None else page_id, "Page"
    fetched_at = at(row_id if hours is None else hours)
    return (
        row_id,
        *page_fields,
        f"https://{site}/{row_id}",
        site,
        "Desk",
        fetched_at,
        content,
    )


def data_field(tag, *subfields):
    """Build a MARCXML datafield. Each subfield is a one-character code followed by its text."""
    subfields_xml = "".join(
        f'<subfield code="{text[0]}">{text[1:]}</subfield>' for text in subfields
    )
    return f'<datafield tag="{tag}" ind1=" " ind2="0">{subfields_xml}</datafield>'


def marc_record(control_number, *fields, leader=LEADER):
    leader_xml = "" if leader is None else f"<leader>{leader}</leader>"
    control_xml = (
        ""
        if control_number is None
        else f'<controlfield tag="001">{control_number}</controlfield>'
    )
    return f"<record>{leader_xml}{control_xml}{''.join(fields)}</record>"


def prefixed(xml, prefix="marc"):
    return xml.replace("<", f"<{prefix}:").replace(f"<{prefix}:/", f"</{prefix}:")


def marc_collection(*records):
    return f'<?xml version="1.0"?>\n<collection>{chr(10).join(records)}</collection>\n'.encode()


EDGE_CASE_DC = dc_record(
    " oai:1 ",
    " 2024-01-02\n",
    '<dc:title> Mills &amp; "Rivers" \\ </dc:title><dc:subject>Mills; ÉTÉ ;; mills</dc:subject>'
    "<dc:subject>Rivers</dc:subject><dc:rights>Open</dc:rights><dc:rights/><dc:type> </dc:type>"
    "<dc:description>a<!-- note -->b<![CDATA[<c>]]>&#13;&#x1F600;<i>d</i>e</dc:description>"
    "<dc:Title>Other case</dc:Title><index>no prefix</index><dc:date.created>1</dc:date.created>"
    "<dc:format><i>nested only</i></dc:format>",
    more=f'<about><x><d:dc xmlns:d="{OAI_DC}"><creator>Deep</creator></d:dc></x></about>'
    '<dc xmlns="urn:other"><title>Wrong namespace</title></dc>',
)

EDGE_CASE_MARC = marc_record(
    "0099",
    data_field(
        "245", "aRiver towns :", "ba &quot;history&quot; \\ /", "cA. Writer.", "aSecond"
    ),
    data_field("505", "tMills", "tBridges"),
    '<controlfield tag="008">late control field</controlfield>',
    data_field("500", "aIncludes<!-- c --> <![CDATA[<index>]]>."),
    data_field("500", "a "),
    data_field("533", "bCity", "a", "aMicrofilm", "zNot wanted"),
    data_field("651", "aUnited States", "y1861-1865."),
    data_field("650", "aCAFÉS.", "2local", "Aupper", "x--", "z"),
    data_field("650", "aCafés"),
    data_field("647", "aNot a subject"),
)
