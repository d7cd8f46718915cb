"""Find secrets in texts: by their form, and by how little they compress.

Passwords that follow no known form still stand out: next to a word such as
"credential", a string that zstandard can't shorten, though it knows the text
around it and common identifiers, was most likely drawn at random.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from tickwise.llm.tables import table

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

SENSITIVE = re.compile(r"passw|passphrase|secret|token|credential|private|bearer|authorization|api.?key|access.?key|signature", re.I | re.A)
LEAST = 8  # characters of a candidate
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=~$!@%^*-]{{{LEAST},}}")
LETTER = re.compile(r"[A-Za-z]")
NAME = re.compile(r"[A-Za-z_-]+=")
MAIL = re.compile(r"[A-Za-z0-9_+-]{1,14}@[A-Za-z0-9-]{1,14}\.[A-Za-z]")
REACH = 48  # characters between a sensitive word and a candidate, on either side
AROUND = 2000  # characters of text on each side that prime the compressor
PIECE = 64  # characters of a long string that are measured together
LEADS = 7  # measurements of each piece; sizes are whole bytes, their mean is finer
NOVEL = 1.25  # compressed size, as a share of what a random string holds
# The same for short strings that are built like a word.
WORD = re.compile(r"[A-Z]?[a-z]{,15}|[A-Z]{,15}")
NOVEL_WORD = 1.5

# Bits in each character of a random string, by the characters that it draws from.
ALPHABETS = [
    (frozenset(letters), math.log2(len(letters)))
    for letters in (
        string.digits,
        string.digits + "abcdef",
        string.ascii_lowercase,
        string.digits + string.ascii_lowercase,
        string.ascii_letters,
    )
]
ANY = math.log2(64)

COMPRESSION = zstandard.ZstdCompressionParameters.from_level(
    6, strategy=zstandard.STRATEGY_LAZY2, min_match=5, window_log=14, write_content_size=False, write_dict_id=False
)

IDENTIFIERS = (
    "abstract access account address application argument array assert async attribute authorization await base64 boolean "
    "buffer callback certificate character class client collection column command config configuration connection const "
    "constructor container content context controller credential database default delete description development directory "
    "document element encoding environment error event example exception execute export extends factory false fetch "
    "filename finally format function generator get handler hash header http https identifier implements import index "
    "instance integer interface internal iterator javascript json key length library list localhost logger manager map "
    "message method module name namespace node null number object operation option package parameter parent parse password "
    "path pattern permission placeholder pointer private process production project property protected protocol provider "
    "public python query random reference register release repository request require resource response result return "
    "schema script secret select sequence server service session setting signature static status storage stream string "
    "struct super switch system table target template test text thread timeout timestamp token transaction true type "
    "undefined update upload user username utils value variable vector version void window your_api_key_here "
    "abcdefghijklmnopqrstuvwxyz 0123456789"
)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of secrets with a known form, leftmost first in each kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that the span adds to a compressed text, as a share of what a random string of its length and alphabet holds.

    The compressor's dictionary holds common identifiers and the text around the
    span, but no other copy of the span.  The span follows scattered letters of the
    dictionary, so that frequent letters are short, too.  Upper case
    alone counts as lower case.
    """
    span = text[start:end]
    # Far enough to see a copy whole that starts or ends within AROUND.
    far, blank = AROUND + end - start, "\0" * len(span)
    after = text[end : end + far].replace(span, blank)[:AROUND]
    before = text[max(0, start - far) : start].replace(span, blank)[-AROUND:]
    known = f"{IDENTIFIERS} {after} {before}".replace("\0", "")
    if span.upper() == span:
        span = span.lower()
    primed = zstandard.ZstdCompressionDict(known.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(dict_data=primed, compression_params=COMPRESSION)
    leads = [known[i::LEADS].encode("utf-8", "replace") for i in range(LEADS)]
    size = sum(len(compressor.compress(lead + span[i : i + PIECE].encode())) for lead in leads for i in range(0, len(span), PIECE))
    size -= sum(len(compressor.compress(lead)) for lead in leads) * -(-len(span) // PIECE)
    letters = set(span)
    return 8 * size / LEADS / len(span) / next((bits for alphabet, bits in ALPHABETS if letters <= alphabet), ANY)


def is_novel(text: str, start: int, end: int) -> bool:
    return novelty(text, start, end) >= (NOVEL_WORD if WORD.fullmatch(text, start, end) else NOVEL)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings within REACH of a sensitive word; a string that contains such words is cut at them."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    ends = [end for _, end in words]
    for m in CANDIDATE.finditer(text) if words else ():
        start, end = m.span()
        at = bisect_left(ends, start - REACH)
        if at == len(words) or words[at][0] > end + REACH:
            continue
        at = bisect_left(ends, start + 1)
        while at < len(words) and words[at][0] < end:
            yield start, words[at][0]
            start, at = words[at][1], at + 1
        yield start, end


def novel_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Strings near a sensitive word that hardly compress and don't touch ``taken``.

    Numbers and short mail addresses are none.  Of name=value, the value alone can be one.
    """
    taken, found = sorted(taken, key=lambda s: s[1]), []
    starts, ends = [s[1] for s in taken], [*accumulate((s[2] for s in taken), max)]
    for start, end in candidates(text):
        before = bisect_left(starts, end)
        if (before and ends[before - 1] > start) or (end - start < 2 * LEAST and MAIL.match(text, start)):
            continue
        name = NAME.match(text, start, end)
        for at in (start, name.end()) if name else (start,):
            if end - at >= LEAST and LETTER.search(text, at, end) and is_novel(text, at, end):
                found.append(("novel", at, end))
                break
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of secrets in a text, by start, then kind; none in a null text."""
    if not text:
        return []
    found = base_spans(text)
    return sorted(found + novel_spans(text, found), key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each run of overlapping spans replaced by the first one's kind."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind} secret>"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Per document, the number of spans of each known form, a checksum of those
    spans, and all ``spans``; reads doc_id and the whole text.

    A span is kind:start:end in code points, end exclusive.  Null texts have none.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [secret_spans(t.as_py()) for t in batch.column("text")]
            base = [[s for s in of if s[0] != "novel"] for of in spans]
            count = lambda kind: pa.array([sum(s[0] == kind for s in of) for of in base], pa.int64())
            digests = [hashlib.sha256(listed(of).encode()).hexdigest() for of in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(count, KINDS[:3]), pa.array(digests, pa.string()), pa.array(map(listed, spans), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = documents.select("doc_id").schema
    for name in ("n_assign", "n_access", "n_hex"):
        schema = schema.add(name, LongType())
    return documents.select("doc_id", "text").mapInArrow(scanned, schema.add("base_sha256", StringType()).add("spans", StringType()))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced; other columns stay."""

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(t.as_py(), secret_spans(t.as_py())) for t in batch.column("text")]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(redacted, documents.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return scan_secrets(table(spark, folder, "documents"))
