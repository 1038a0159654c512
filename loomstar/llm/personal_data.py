"""Personal data in texts: mail and network addresses, card and phone numbers.

Patterns find the usual ways of writing them. A tagger of characters (see `char_tagger`)
finds others, such as phone numbers without a plus or addresses with "(at)". It learns from
passages of the corpus, labelled by the patterns, with more personal data written into them.
Windows of a text overlap; each gives the tags of its middle, and the spans are then read off
the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.char_tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

MAIL_NAME = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look behind the first digit keep long runs of digits from being read again and again.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, MARGIN = 256, 24
"""Characters of a window, and those at each end that only give context."""
PASSAGE = 128
"""Characters of a passage to learn from."""
BATCH = 2048
"""Windows tagged at once; bounds the memory a long text takes."""


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit of a card number agrees with the others."""
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def in_byte(number: str) -> bool:
    short = number.lstrip("0")
    return len(short) <= 3 and int(short or "0") <= 255


def mails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses: each host, with the name that runs up to its @."""
    end = 0
    for host in MAIL_HOST.finditer(text):
        at = host.start()
        before = text[max(end, text.rfind("@", end, at) + 1) : at]
        name = len(before) - len(before.rstrip(MAIL_NAME))
        if name:
            end = host.end()
            yield at - name, end


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; spans of one kind do not overlap."""
    found = [("email", *span) for span in mails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(in_byte, m.group().split(".")))]
    for m in CARD.finditer(text):
        number = digits(m.group()) if m.end() - m.start() <= 40 else ""
        if 16 <= len(number) <= 19 and luhn(number):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m.group())) <= 15]


def sensible(kind: str, text: str) -> bool:
    """Whether tagged text can be of its kind, however it is written."""
    number = digits(text)
    if kind == "email":
        return bool(re.search(r"@|\bat\b", text, re.I) and re.search(r"[^\W_].*(@|\bat\b).*[^\W_].*(\.|\bdot\b).*[^\W_]", text, re.I))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(map(in_byte, parts))
    if kind == "card":
        return 13 <= len(number) <= 19 and luhn(number)
    return 8 <= len(number) <= 15 and len(re.findall("[0-9]+", text)) > 1


# --- learning -------------------------------------------------------------------


def written(draw: random.Random) -> tuple[str | None, str]:
    """An invented piece of personal data in some way of writing, or with None a piece that only looks like it."""
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9)))
    kind = draw.choice([*KINDS, None])
    if kind == "email":
        at, dot = draw.choice([("@", "."), (" at ", " dot "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", " . ")])
        name = word() + draw.choice(["", number(2), "." + word(), "_" + word()])
        return kind, name + at + word() + dot + draw.choice(["com", "org", "net", "de", "fr", "es", "example" + dot + "com"])
    if kind == "ip":
        return kind, draw.choice([".", ".", "[.]", " . "]).join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == "card":
        start = number(draw.choice([12, 14, 15, 15, 15]))
        full = next(start + last for last in "0123456789" if luhn(start + last))
        gap = draw.choice(["", " ", "-", ".", "  "])
        return kind, gap.join(full[i : i + 4] for i in range(0, len(full), 4))
    if kind == "phone":
        return kind, draw.choice(["+{} ({}) {}-{}", "+{} {} {} {}", "00{} {} {} {}", "({1}) {2}-{3}", "{1}-{2}-{3}", "{1}.{2}.{3}", "0{1} / {2} {3}"]).format(
            number(draw.randint(1, 2)), number(3), number(3), number(4)
        )
    return None, draw.choice(
        [number(draw.randint(1, 8)), f"{number(2)}.{number(2)}", f"{number(4)}-{number(2)}-{number(2)}", f"{number(1)}.{number(1)}.{number(1)}",
         f'"{draw.getrandbits(160):040x}"', f"{number(3)},{number(3)}", f"look at {word()}", f"{number(2)}:{number(2)}", f"${number(3)}.{number(2)}"]
    )


def passages(documents: DataFrame, most: int) -> list[str]:
    """Up to `most` different passages, around the first digit or @ of a text."""
    first = F.regexp_instr("text", F.lit("[0-9@]"))
    passage = F.substring("text", F.greatest(first - PASSAGE // 3, F.lit(1)), F.lit(PASSAGE))
    different = documents.where("text IS NOT NULL").select(passage.alias("passage")).distinct()
    return [row.passage for row in different.orderBy(F.xxhash64("passage"), "passage").limit(most).collect()]


def train(documents: DataFrame, most: int = 3000, steps: int = 250, seed: int = 0) -> Tagger:
    """Learn from at most `most` passages of the documents' texts, or from invented data alone if there are none."""
    draw = random.Random(seed)
    texts = passages(documents, most) or [""]
    windows = np.zeros((PASSAGE, max(len(texts), 500)), np.uint8)
    tags = np.zeros(windows.shape, np.int64)
    for i in range(windows.shape[1]):
        text, more = texts[i % len(texts)], []
        for _ in range(draw.randint(0, 2)):
            kind, piece = written(draw)
            blanks = [m.start() for m in re.finditer(" ", text[: PASSAGE - 40])] or [0]
            at = draw.choice(blanks)
            if any(start <= at <= end for _, start, end in more):
                continue
            more = [(k, *((s, e) if e <= at else (s + len(piece) + 1, e + len(piece) + 1))) for k, s, e in more]
            more.append((kind, at + 1, at + 1 + len(piece)))
            text = f"{text[:at]} {piece}{text[at:]}"
        kinds = symbols(text)[:PASSAGE]
        windows[: len(kinds), i] = kinds
        for kind, start, end in [*pattern_spans(text), *more]:
            tags[start:end, i] = KINDS.index(kind) + 1 if kind else 0
    tagger = Tagger(len(KINDS) + 1, seed=seed)
    tagger.learn(windows, tags, steps, seed=seed)
    return tagger


# --- finding --------------------------------------------------------------------


def tagged(texts: list[str], tagger: Tagger) -> Iterator[np.ndarray]:
    """The tags of each text, put together from the middles of overlapping windows."""
    step = WINDOW - 2 * MARGIN
    waiting: list[tuple[np.ndarray, np.ndarray, int]] = []  # characters, tags to fill, start

    def fill() -> None:
        kinds = np.zeros((len(waiting), WINDOW), np.uint8)
        for row, (all_kinds, _, start) in zip(kinds, waiting):
            part = all_kinds[start : start + WINDOW]
            row[: len(part)] = part
        tagged = np.ascontiguousarray(tagger.tag(np.ascontiguousarray(kinds.T)).T)
        for best, (all_kinds, tags, start) in zip(tagged, waiting):
            low = MARGIN if start else 0
            high = WINDOW if start + WINDOW >= len(all_kinds) else WINDOW - MARGIN
            tags[start + low : start + high] = best[low : min(high, len(all_kinds) - start)]
        waiting.clear()

    done = []
    for text in texts:
        kinds = symbols(text)
        tags = np.zeros(len(kinds), np.uint8)
        done.append(tags)
        for start in range(0, max(1, len(kinds) - 2 * MARGIN), step) if len(kinds) else ():
            waiting.append((kinds, tags, start))
            if len(waiting) == BATCH:
                fill()
    if waiting:
        fill()
    yield from done


def added_spans(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """Tagged runs that can be what they seem and touch nothing that is known."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if not tags[start] or any(s < end and start < e for _, s, e in known):
            continue
        kind, piece = KINDS[tags[start] - 1], text[start:end]
        start, end = end - len(piece.lstrip()), start + len(piece.rstrip())
        if end - start <= 100 and sensible(kind, text[start:end]):
            found.append((kind, start, end))
    return found


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data in each text.

    Returns doc_id with two arrays of spans (kind, start, end; end exclusive, in characters), each
    in the order of KINDS, then of start: `base`, what the patterns find, and `spans`, that and what
    the tagger adds. Null and empty texts have none; repeated rows and rows without a doc_id are
    treated like others. Reads no other columns.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        rows = []
        for text, tags in zip(texts, tagged(texts, shared.value)):
            base = pattern_spans(text)
            spans = sorted(base + added_spans(text, tags, base), key=lambda s: (KINDS.index(s[0]), s[1]))
            rows.append([[dict(zip(("kind", "start", "end"), s)) for s in part] for part in (base, spans)])
        return pd.DataFrame(rows, columns=["base", "spans"])

    found = documents.select("doc_id", find(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
