"""Web archives: WARC records in Zstandard frames that share a dictionary.

Each archive opens with a skippable frame that holds the dictionary, followed
by one frame per record, so any record can be read on its own and any reader of
``.warc.zst`` files can open it.  A payload that was archived before is written
as a revisit record, which names the response that holds it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfit.llm.shared import Scratch, open_folder

#: Payloads from this size on are stored once.
REVISIT_FROM = 100
#: First four bytes of the frame that holds the dictionary.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit, with the headers of the full response only, if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    lines.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int = 64 * 1024) -> bytes:
    """A Zstandard dictionary; where the samples are too few to train one, their own bytes serve."""
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_archives(pages: DataFrame, scratch: Scratch, sampled: int = 400, sample_bytes: int = 32 * 1024, level: int = 3) -> DataFrame:
    """Archive ``pages(page_id, url, html)``, one file per partition, and return the written ``file`` names.

    The dictionary is trained on up to ``sampled`` records drawn by a hash of
    their ids, of each at most ``sample_bytes``.  Of equal payloads of 100 bytes
    or more, the smallest page id is the response and the others revisit it.  A
    null html is an empty payload, a null url is left out.  Rows that repeat that
    smallest id are all responses.  Other columns of ``pages`` aren't archived.

    Every attempt at a task writes a file of its own, and only the files of
    attempts that finished are returned.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    again = (pages.where(F.octet_length("html") >= REVISIT_FROM).groupBy("digest")
             .agg(F.min("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(again, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("response"), F.col("response")))
    pages = pages.select("page_id", "url", "html", "digest", "refers_to")

    drawn = pages.select("page_id", "url", "html", "digest").orderBy(F.xxhash64("page_id")).limit(sampled)
    drawn = drawn.withColumn("html", F.substring("html", 1, sample_bytes)).toArrow().to_pylist()
    shared = train_dictionary([record(r["page_id"], r["url"], r["html"].encode("utf-8", "surrogatepass"), r["digest"], None) for r in drawn])
    folder = scratch.path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path)
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        name, rows = f"{uuid.uuid4().hex}.warc.zst", 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            out.write(DICTIONARY_FRAME + len(shared).to_bytes(4, "little") + shared)
            for batch in batches:
                for start in range(0, len(batch), 256):
                    for r in batch.slice(start, 256).to_pylist():
                        out.write(packer.compress(record(r["page_id"], r["url"], r["html"].encode("utf-8", "surrogatepass"), r["digest"], r["refers_to"])))
                        rows += 1
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": pa.array([rows], pa.int64())})

    return scratch.save(pages.mapInArrow(write, "file string, records long"))


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a stream of uncompressed WARC data."""
    ahead = b""
    while True:
        while b"\r\n\r\n" not in ahead:
            more = stream.read(1 << 16)
            if not more:
                if ahead.strip():
                    raise ValueError("the archive ends within a record")
                return
            ahead += more
        head, _, ahead = ahead.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
        size, parts = int(headers["Content-Length"]) + 4, [ahead]
        have = len(ahead)
        while have < size:
            parts.append(stream.read(max(1 << 16, size - have)))
            if not parts[-1]:
                raise ValueError("the archive ends within a record")
            have += len(parts[-1])
        ahead = b"".join(parts)
        yield headers, ahead[:size - 4]
        ahead = ahead[size:]


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives named in ``file`` as streams, one row per record.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest`` as
    the record states it, ``payload_bytes`` of the full payload, and ``payload``,
    which is null for revisits.
    """
    kind = ("page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    number = lambda urn: int(found[0]) if urn and (found := re.findall(r"-?\d+", urn)) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                files, path = open_folder(uri)
                with files.open_input_stream(path, compression=None) as raw:
                    if raw.read(4) != DICTIONARY_FRAME:
                        raise ValueError(f"{uri} doesn't start with a dictionary")
                    shared = raw.read(int.from_bytes(raw.read(4), "little"))
                    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
                    rows, held = [], 0
                    for headers, block in parse_records(unpacker.stream_reader(raw, read_across_frames=True)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = headers["WARC-Type"] == "revisit"
                        rows.append({
                            "page_id": number(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                            "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
                            "digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else payload,
                        })
                        held += len(payload)
                        if held > 8 << 20 or len(rows) >= 4096:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # One archive a task: they are as large as the partitions they were written from.
    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, kind)
