"""Personal data in texts, also where it is disguised, with its place in the source.

Plain identifiers are found in the text as it is.  Texts with signs of a
disguise are rewritten by transducers: look-alike letters become the usual ones,
spelled digits become figures, and "at" and "dot" become their characters.
Every rewritten character remembers which source characters it came from, so
what is found in the rewritten text is reported where it stands in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from indexflow.llm.columnar import text_slices

KINDS = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What a text must hold, at least, to have an identifier of each kind.
NEEDED = {"email": "@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}

# Letters of other scripts that look like Latin ones, then full-width signs.
LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοαΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXIJSoaABEZHIKMNOPTYX"))
TRANSLATION = str.maketrans(LOOKALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {"．": ".", "。": ".", "‐": "-", "‑": "-", "–": "-"})
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Either case of each letter, but no signs that only fold to it, such as a long s.
NAMES = "(?-i:" + "|".join("".join(f"[{c}{c.upper()}]" for c in name) for name in DIGITS) + ")"

# "name at example dot com", with or without brackets; bare words count only where both stand.
AT = r"\s*[\[({<]\s*at\s*[\])}>]\s*|\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({<]\s*dot\s*[\])}>]\s*)[a-z])"
DOT = r"\s*[\[({<]\s*dot\s*[\])}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9])"
# Spaces and hyphens between spelled digits belong to the disguise.
SPELLED = rf"\b(?:{NAMES})\b(?:[\s-]+(?=(?:{NAMES})\b))?"
DISGUISES = re.compile(f"(?P<at>{AT})|(?P<dot>{DOT})|(?P<digit>{SPELLED})", re.IGNORECASE)

# What a text must hold, at least, for the rewriting to make an identifier: a translated
# character, "at" or "dot" as above, or a spelled digit next to a figure or another one.
# Arrow's patterns know only ASCII white space, so the rest is listed.
SPACE = r"\s\x0b\x1c-\x1f\x{85}\pZ"
SIGNS = "|".join(
    [
        "[" + "".join(rf"\x{{{c:x}}}" for c in TRANSLATION) + "]",
        rf"(?i:[\[({{<][{SPACE}]*(?:at|dot)[{SPACE}]*[\])}}>]|[{SPACE}]dot[{SPACE}])",
        rf"\b{NAMES}\b[{SPACE}().-]*(?:[0-9]|{NAMES}\b)",
        rf"[0-9][{SPACE}().-]*\b{NAMES}\b",
    ]
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        name = LOCAL.match(text[done:at][::-1])
        domain = DOMAIN.match(text, at + 1)
        if name and domain:
            yield at - name.end(), domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


def find_plain(text: str, kinds=KINDS) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers, by start and kind.

    Matches of one kind do not overlap.  A match with a part over 255 (ip), a
    wrong number of digits (card, phone) or a wrong check digit (card) is
    dropped, and the search goes on behind it.
    """
    found = []
    if "email" in kinds:
        found += [(a, 0, b) for a, b in emails(text)]
    if "ip" in kinds:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for number, kind, pattern, least, most in ((2, "card", CARD, 14, 19), (3, "phone", PHONE, 10, 15)):
        if kind in kinds:
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    found.append((m.start(), number, m.end()))
    return sorted(found)


def rewrite(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and the pieces it was made of.

    Returns the places in the rewritten text and in the source where a piece
    begins.  Pieces alternate between copied text and single characters that
    stand for a longer disguise.
    """
    text = text.translate(TRANSLATION)  # one character each, so places stay
    parts, made, source, length, done = [], [0], [0], 0, 0
    for m in DISGUISES.finditer(text):
        new = "@" if m["at"] else "." if m["dot"] else DIGITS[re.match("[A-Za-z]+", m[0])[0].lower()]
        parts += [text[done : m.start()], new]
        length += m.start() - done
        made += [length, length + 1]
        source += [m.start(), m.end()]
        length, done = length + 1, m.end()
    return "".join([*parts, text[done:]]), made, source


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """Identifiers of the rewritten text, with their places in the source."""
    plain, made, source = rewrite(text)
    found = []
    for start, kind, end in find_plain(plain):
        k, last = bisect_right(made, start) - 1, bisect_right(made, end - 1) - 1
        begin = source[k] + start - made[k]
        # An odd piece is one character that stands for everything up to the next piece.
        stop = source[last + 1] if last % 2 else source[last] + end - made[last]
        found.append((begin, kind, begin + len(text[begin:stop].rstrip())))
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, the numbers of plain finds ``n_email, n_ip, n_card,
    n_phone``, ``plain_spans`` and ``spans``.  Spans are written
    ``kind:start:end`` in code points, the end exclusive, ordered by start, then
    kind, with commas between; ``spans`` also has disguised identifiers, where
    they do not overlap plain ones.  Null text counts as empty and has none.
    Rows that repeat a ``doc_id`` each get a row.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            plain: list[list] = [[] for _ in range(len(texts))]
            for kind, pattern in NEEDED.items():
                for i in np.flatnonzero(pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)):
                    plain[i] += find_plain(texts[i].as_py(), (kind,))
            spans = [sorted(found) for found in plain]
            counts = [[sum(k == kind for _, k, _ in found) for found in spans] for kind in range(len(KINDS))]
            base = [joined(found) for found in spans]
            for i in np.flatnonzero(pc.match_substring_regex(texts, SIGNS).to_numpy(zero_copy_only=False)):
                more = [s for s in find_disguised(texts[i].as_py()) if all(s[2] <= a or b <= s[0] for a, _, b in spans[i])]
                spans[i] = sorted(spans[i] + more)
            yield pa.record_batch(
                [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()), pa.array(map(joined, spans), pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "plain_spans", "spans"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, plain_spans string, spans string")
