"""Finds personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find the *plain* spans. A skip-chain conditional random field then labels all other
tokens that hold digits or an ``@``, such as a phone number that is repeated without its country
code. Its potentials are the token's shape, the labels of adjacent tokens, and the labels of similar
tokens anywhere in the text (the same value but for case, separators and a leading code). Loopy
message passing lets a value that is plain in one place be recognised in the others. Plain spans are
never given up. All other tokens can only have the label *none*, so they need no part in the passing.

A token is linked to the nearest plain spans of the same value, however far away, and not to all its
repeats, so the last repeat has the same evidence as the first. Values without a plain span have their
first token as a hub. All texts of a batch are passed together, so work stays in proportion to the
text. The field is trained on the plain spans of
a bounded sample of documents. Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrow_text import small_batches

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 4000
ROUNDS = 8
#: Digits that similar numbers share at their end, and characters between adjacent tokens.
SAME_DIGITS = 9
MOST_DIGITS = 19
ADJACENT = 2

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_INNER = r"\s,;:<>\"'|#*$&!?="  # characters that end a token
#: A token starts where the character before it ended one, so each stretch of text is tried once.
_TOKEN = re.compile(rf"(?<![^{_INNER}])[^{_INNER}0-9@]*+[0-9@][^{_INNER}]*+")
#: Groups of digits with at most one space, dot or hyphen between them.
_GROUPS = re.compile(r"\(?[0-9]++\)?(?:[\x20.-]?\(?[0-9]++\)?)+")
_GROUP = re.compile(r"\(?([0-9]+)\)?")
N_SHAPES = 12
Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches, leftmost and without overlap per kind, by start."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        # the local part is the run of its characters before the @; scanning it backwards keeps this linear
        run = _LOCAL.match(text[last:m.start()][::-1]).end()
        last = m.end() if run else m.start() + 1
        if run:
            found.append((m.start() - run, m.end(), 0))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _spaced_repeats(text: str, plain: list[Span]) -> Iterator[Span]:
    """Numbers in several groups that repeat a plain one, perhaps without its first digits, with kind -1."""
    known = {}
    for start, end, kind in plain:
        if KINDS[kind] in ("card", "phone"):
            digits = "".join(filter(str.isdigit, text[start:end]))
            known[digits[-SAME_DIGITS:]] = digits
    at, covered = 0, 0
    for chain in _GROUPS.finditer(text) if known else ():
        while at < len(plain) and plain[at][0] < chain.end():
            covered = max(covered, plain[at][1])
            at += 1
        groups = [g for g in _GROUP.finditer(text, *chain.span()) if g.start() >= covered]
        first = 0
        while first < len(groups):
            digits, last = "", first
            while last < len(groups) and len(digits) < MOST_DIGITS:
                digits += groups[last][1]
                last += 1
                if len(digits) >= SAME_DIGITS and known.get(digits[-SAME_DIGITS:], "").endswith(digits):
                    if last - first > 1:
                        yield groups[first].start(), groups[last - 1].end(), -1
                    first = last - 1
                    break
            first += 1


def _other_tokens(text: str, plain: list[Span]) -> Iterator[Span]:
    """Tokens with a digit or ``@`` outside plain spans, with kind -1."""
    spaced = list(_spaced_repeats(text, plain))
    yield from spaced
    plain = sorted([*plain, *spaced])
    at, covered = 0, 0
    for m in _TOKEN.finditer(text):
        while at < len(plain) and plain[at][0] < m.end():
            covered = max(covered, plain[at][1])
            at += 1
        if m.start() >= covered:
            yield m.start(), m.start() + len(m[0].rstrip(".)")), -1


def _shape(token: str) -> list[float]:
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    return [1, "@" in token, token.count(".") == 3, token[:1] == "+", letters > 0, 2 * letters > len(token), digits < 4,
            4 <= digits < 9, 9 <= digits < 12, 12 <= digits < 16, digits >= 16, "-" in token or " " in token]


def _same(token: str) -> str | None:
    """What similar tokens have in common, or None for tokens too short to tell."""
    if "@" in token:
        return token.lower()
    digits = "".join(filter(str.isdigit, token))
    return digits[-SAME_DIGITS:] if len(digits) >= SAME_DIGITS and not any(map(str.isalpha, token)) else (
        token if token.count(".") == 3 else None)


def _links(tokens: list[tuple[int, bool]]) -> Iterator[tuple[int, int]]:
    """Links among the tokens (node, plain) of one value: from each open one to the plain ones next to it
    on both sides, or to the first token if none is plain."""
    if not any(plain for _, plain in tokens):
        yield from ((tokens[0][0], node) for node, _ in tokens[1:])
        return
    for way in (tokens, reversed(tokens)):
        hub = None
        for node, plain in way:
            if plain:
                hub = node
            elif hub is not None:
                yield hub, node


class TokenField:
    """Potentials: ``shape`` (a column per label, *none* first), ``near`` and ``alike`` for equal labels of
    adjacent and of similar tokens."""

    def __init__(self, shape: np.ndarray, near: float, alike: float):
        self.shape, self.near, self.alike = shape, near, alike

    def label(self, nodes: np.ndarray, plain: np.ndarray, edges: np.ndarray, pulls: np.ndarray) -> np.ndarray:
        """The likeliest label of each node. ``plain`` has the known labels (0 where open)."""
        own = nodes @ self.shape
        known = plain > 0
        own[known] = -50.0
        own[known, plain[known]] = 50.0
        a, b = np.concatenate([edges, edges[:, ::-1]]).T
        n, pull = len(edges), np.concatenate([pulls, pulls])[:, None]
        back = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
        message = np.zeros((2 * n, own.shape[1]))
        heard = ~known[b][:, None]  # many open repeats must not outvote a known label
        for _ in range(ROUNDS if n else 0):
            belief = own.copy()
            np.add.at(belief, b, message)
            out = belief[a] - message[back]
            out = out - out.max(1, keepdims=True)
            # equal labels gain the pull, so a message is log(sum + (e^pull - 1) * own part)
            new = np.log(np.exp(out).sum(1, keepdims=True) + np.expm1(pull) * np.exp(out))
            message = heard * (0.5 * message + 0.5 * (new - new.mean(1, keepdims=True)))
        np.add.at(own, b, message)
        return own.argmax(1)

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
        """Per text (start, end, kind, plain) of all personal data, by start."""
        result, shapes, plain, edges, pulls, places = [], [], [], [], [], []
        for row, text in enumerate(texts):
            fixed = plain_spans(text)
            result.append([(*s, True) for s in fixed])
            tokens = sorted([*fixed, *_other_tokens(text, fixed)])
            before, seen = None, {}
            for start, end, kind in tokens if len(tokens) > len(fixed) else ():
                node, token = len(shapes), text[start:end]
                shapes.append(_shape(token))
                plain.append(kind + 1)
                places.append((row, start, end))
                if before is not None and start - before <= ADJACENT:
                    edges.append((node - 1, node))
                    pulls.append(self.near)
                before, same = end, _same(token)
                if same is not None:
                    seen.setdefault(same, []).append((node, kind >= 0))
            for alike in seen.values():
                found = list(_links(alike))
                edges += found
                pulls += [self.alike] * len(found)
        if shapes:
            known = np.array(plain)
            labels = self.label(np.array(shapes, np.float64), known, np.array(edges, np.int64).reshape(-1, 2), np.array(pulls))
            for node in np.flatnonzero((labels > 0) & (known == 0)).tolist():
                row, start, end = places[node]
                result[row].append((start, end, int(labels[node]) - 1, False))
        return [sorted(s, key=lambda x: (x[0], x[2])) for s in result]

    @classmethod
    def fit(cls, texts: list[str]) -> TokenField:
        """Shapes by a softmax regression on the labels of the plain spans; the pulls from how often
        adjacent and similar tokens of them agree."""
        shapes, labels, pairs = [], [], {"near": [1, 2], "alike": [1, 2]}
        for text in texts:
            fixed = plain_spans(text)
            before, seen = None, {}
            for start, end, kind in sorted([*fixed, *_other_tokens(text, fixed)]):
                token = text[start:end]
                shapes.append(_shape(token))
                labels.append(kind + 1)
                same = _same(token)
                for name, other in (("near", before[1] if before and start - before[0] <= ADJACENT else None), ("alike", seen.get(same))):
                    if other is not None:
                        pairs[name][0] += other == kind
                        pairs[name][1] += 1
                before = (end, kind)
                if same is not None:
                    seen[same] = kind
        pull = {name: float(np.clip(np.log(agree * len(KINDS) / max(1, n - agree)), 0.0, 8.0)) for name, (agree, n) in pairs.items()}
        x, y = np.array(shapes, np.float64).reshape(-1, N_SHAPES), np.eye(len(KINDS) + 1)[labels] if labels else np.empty((0, 5))
        theta = np.zeros((N_SHAPES, len(KINDS) + 1))
        theta[0, 0] = 2.0
        for _ in range(300 if len(x) else 0):
            odds = x @ theta
            p = np.exp(odds - odds.max(1, keepdims=True))
            theta += 1.0 * (x.T @ (y - p / p.sum(1, keepdims=True)) / len(x) - 1e-2 * theta)
        return cls(theta, pull["near"], pull["alike"])


def fit_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> TokenField:
    """A field trained on a bounded, reproducible sample of documents with a digit or ``@``."""
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    part = F.pmod(F.xxhash64(id_col, F.lit("training")), F.lit(1 << 20)) < int(share * (1 << 20))
    rows = (docs.where(part & F.rlike(text_col, F.lit("[0-9@]"))).orderBy(id_col).select(text_col)
            .limit(2 * TRAINING_DOCUMENTS).collect())
    return TokenField.fit([r[0] for r in rows])


def find_personal_data(text: Column | str, field: TokenField) -> Column:
    """Spans of personal data by start: array of (kind, start, end, plain), in code points, end exclusive."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
        for texts in small_batches(batches):
            spans = field.spans([t or "" for t in texts.to_pylist()])
            flat = [dict(kind=KINDS[k], start=a, end=b, plain=p) for s in spans for a, b, k, p in s]
            ends = pa.array(np.cumsum([0, *map(len, spans)]), pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(flat, kind))

    return find(text)


def masked(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[email]``. Of spans that
    overlap, the first names the whole stretch."""

    @F.arrow_udf("string")
    def mask(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in small_batches(batches):
            out = []
            for text, spans in zip(texts.to_pylist(), lists.to_pylist()):
                parts, at = [], 0
                for s in spans or () if text is not None else ():
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"[{s['kind']}]"]
                    at = max(at, s["end"])
                out.append("".join([*parts, text[at:]]) if parts else text)
            yield pa.array(out, pa.string())

    return mask(text, spans)
