"""Archives give back their pages, and damage is reported. All records are made up for the tests."""

import gzip
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import SCHEMAS, add_conflicting_columns, make_prose
from tests.making import to_multiset, make_df
from weirhouse.llm.warc import read_archives, resolve_revisits, write_archives
from weirhouse.llm.warc_records import (
    RECORD_MARKER,
    encode_chunked,
    decode_chunked,
    parse_records,
    record,
)
from weirhouse.session import written

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_segmented_response(record_id, block, total=None):
    """Yield a response split into four WARC segment records."""
    segment_size = len(block) // 4 + 1
    segments = [
        block[start : start + segment_size]
        for start in range(0, len(block), segment_size)
    ]
    yield record(
        "response", {"WARC-Record-ID": record_id, "WARC-Segment-Number": 1}, segments[0]
    )
    for segment_number, segment in enumerate(segments[1:], 2):
        total_length = (
            (total or len(block)) if segment_number == len(segments) else None
        )
        headers = {
            "Origin-ID": record_id,
            "Number": segment_number,
            "Total-Length": total_length,
        }
        yield record(
            "continuation",
            {f"WARC-Segment-{k}": v for k, v in headers.items()},
            segment,
        )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@settings(deadline=None, database=None)
@given(st.binary(), st.integers(1, 900))
def test_chunked_encoding_round_trips(fragment, repeats):
    assert decode_chunked(encode_chunked(fragment * repeats)) == fragment * repeats


def test_decode_chunked_skips_extensions_and_trailers_and_rejects_malformed_bodies():
    body = b"A;x=y\r\n0123456789\r\n1 \r\n\n\r\n0\r\nExpires: never\r\n\r\n"
    assert decode_chunked(body) == b"0123456789\n"
    for malformed_body in (
        b"",
        b"5\r\nabc",
        b"1\r\nabc\r\n0\r\n\r\n",
        b"1\r\na\r\n",
        b"-1\r\n",
    ):
        with pytest.raises(ValueError):
            decode_chunked(malformed_body)


def test_rejects_truncated_archive():
    with pytest.raises(ValueError, match="ends within"):
        list(
            parse_records(
                iter(record("response", {}, b"x" * 50)[:-9].split(RECORD_MARKER))
            )
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pages_round_trip_when_segments_span_multiple_files(spark, tmp_path):
    edge_case_fragments = [
        "WARC/",
        "WARC",
        "W",
        "WARC/1.1\r\n",
        "\r\n\r\n",
        "0\r\n",
        "\x00",
        "é😀",
    ]
    html_bodies = [
        "".join(random.Random(n).choices(edge_case_fragments, k=n * n * 40))
        for n in range(1, 20)
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(html_bodies)]
    dup_html = make_prose(1, 900)
    small_html = "é" * 499 + "x"
    rows += [
        (30, "u", dup_html),
        (32, "u", dup_html),
        (32, "u", dup_html),
        (None, None, dup_html),
        (31, "", dup_html),
    ]
    rows += [
        (40, "u", small_html),
        (41, "u", small_html),
        (42, "u", small_html + "x"),
        (43, "u", small_html + "x"),
    ]
    rows += [(50, "WARC/ a\r\nb", None), (51, "u", "")]
    archive_dir = tmp_path / "archives"
    pages_df = add_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows), "record_id", "refers_to"
    )
    write_archives(pages_df, str(archive_dir), segment_bytes=1500, records_per_file=40)

    records = resolve_revisits(
        written(read_archives(spark, str(archive_dir))), "payload"
    ).collect()
    escaped_urls = {"WARC/ a\r\nb": "WARC/%20a%0D%0Ab"}
    assert to_multiset(
        [(r.page_id, r.url, r.payload.decode(), r.error) for r in records]
    ) == to_multiset(
        [(n, escaped_urls.get(url, url), html or "", None) for n, url, html in rows]
    )
    revisits = {
        r.page_id: r.original_page_id for r in records if r.record_type == "revisit"
    }
    assert revisits == {30: 32, 31: 32, None: 32, 42: 43}
    members_per_file = [
        list(iter_gzip_members(path.read_bytes()))
        for path in archive_dir.glob("*.warc.gz")
    ]
    assert all(
        member.startswith(b"WARC/1.1\r\n")
        for members in members_per_file
        for member in members
    )
    assert any(
        b"WARC-Type: continuation" in members[0]
        for members in members_per_file
        if members
    )


def test_reassembles_out_of_order_segments_and_reports_each_corruption_type(
    spark, tmp_path
):
    block = HTTP_HEADERS + encode_chunked(b"payload " * 20)
    records = [
        record("warcinfo", {}, b"about"),
        *make_segmented_response("good", block),
    ]
    records += make_segmented_response("long", block, total=5)
    for missing_index in range(4):
        records += [
            segment
            for n, segment in enumerate(
                make_segmented_response(f"lost {missing_index}", block)
            )
            if n != missing_index
        ]
    unsegmented = {
        "plain": b"HTTP/1.1 200 OK\r\n\r\n1\r\n",
        "framing": HTTP_HEADERS + b"9\r\n",
        "digest": block,
    }
    for record_id, content in unsegmented.items():
        digest = "sha1:AAAA" if record_id == "digest" else None
        headers = {"WARC-Record-ID": record_id, "WARC-Payload-Digest": digest}
        records.append(record("response", headers, content))
    random.Random(1).shuffle(records)
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            gzip.compress(b"".join(records[file_index::3]))
        )

    parsed_records = read_archives(spark, str(tmp_path)).collect()
    assert {r.record_id: r.error or bytes(r.payload) for r in parsed_records} == {
        "good": b"payload " * 20,
        "plain": b"1\r\n",
        "long": "wrong total length",
        "framing": "broken chunked framing",
        "digest": "wrong payload digest",
        **{f"lost {missing_index}": "missing segment" for missing_index in range(4)},
    }
