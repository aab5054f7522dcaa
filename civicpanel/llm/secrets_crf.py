"""Secret scans: fixed patterns, widened by a linear-chain conditional random field.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. They also label the tokens of a sample of texts, from
which the random field learns what secrets look like: their shape, the words
beside them and the file around them. It then tags every token as the begin of
a secret, inside one, or outside, and the best tag sequence adds secrets that no pattern
describes, such as bearer tokens. Patterns' findings always stay.

Tokens with a digit and at least eight characters can be secrets anywhere, all
others only right after a word such as "password" or "bearer" or after a sign
of assignment. The rest is outside by definition, so the best sequence of a
whole text falls apart into short runs of such tokens, each decoded on its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "learned")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<!\S)[^\s\d]*+\d\S*+")
CORE = re.compile(r"[A-Za-z0-9+/_=-][^\s\"'`<>()\[\]{},;]*")
CUE = re.compile(r"pass|secret|token|key|auth|bearer|credential|pwd|private", re.IGNORECASE)
#: what stands right before a value: a cue word, a sign of assignment, or both
#: (a word is searched for its first cue only, so long runs of cue words take no longer than other text)
HINT = re.compile(r"""(?:(?<![\w-])(?>[\w-]*?(?:pass|secret|token|key|auth|bearer|credential|pwd|private))[\w-]*+["']?|(?=[:=]))"""
                  r"""(?:\x20*+[:=]\x20*+|\x20++)["']?(?=[A-Za-z0-9+/_=-])""", re.IGNORECASE)
NAMED = re.compile(r"""(?:pass(?:w|phrase|code|\b)|secret|token|(?:api|access|private)[_-]?key|bearer|credential|pwd)[\w-]*["']?\s*[:=]\s*["']?$"""
                   r"""|[:=]\s*["']?bearer\s+$""", re.IGNORECASE)
#: forms with digits that are no secrets, shown to the tagger beside the sampled texts
ORDINARY = """2024-01-01T10:00:00 2019-11-30 12:30:45.123 v1.20.3-beta2 https://example.com/a1/b2c3 room12345678
1234567890 192.168.100.200 a.b7@mail8.example.com +15554443333 chapter12.section4 ISBN978-3-16-148410 covid-19-related
1,234,567.89 2021/12/24T00:00Z mp3-player2000 28-year-old page123-page145 2020-2021-season""".split()
#: values after cue words and signs, made up: ordinary ones, and secrets without digits or of few characters
ORDINARY_VALUES = ("the secret garden", "a key point", "pass through", "the author wrote", "private school", "Note: this",
                   "Subject: meeting", "a token gesture", "color=blue", "name: Anderson", "passengers arrived",
                   "authorities responsible", "type = string", "at 10:30", "width=100", "key considerations",
                   "location: Constantinople", "secret organisation", "bearer of", "key: name", "see https://example.com/about")
SECRET_VALUES = ("pwd: openthegates", "password = letmein", "passphrase: mellonfriend", "secret: xkqz", "pwd=ab12",
                 "Authorization: Bearer qwertyuiopasdfgh", "auth: bearer QmxhYmxhYmxhYmxh", "token: abcdefGHIJKL")
BEGIN, INSIDE, OUTSIDE = range(3)
MIN_LENGTH = 8

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of what the patterns find, by start and then kind."""
    found: list[Span] = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


FEATURES = ("bias", "length 8", "length 12", "length 16", "length 24", "length 40", "no letters", "hex letters only",
            "lower and digits", "upper and digits", "mixed case and digits", "address sign", "dots between digits",
            "web address", "word characters only", "few changes", "some changes", "many changes", "mostly digits",
            "cue before", "sign before", "cue after", "cue inside", "joined to the one before",
            "file with many such tokens", "file with private key", "no digits", "length below 8", "named right before")


def _features(text: str, start: int, end: int, joined: bool, dense: bool, private: bool) -> list[int]:
    """Which of ``FEATURES`` the token ``text[start:end]`` has."""
    token = text[start:end]
    size, digits = end - start, sum(c.isdigit() for c in token)
    letters = [c for c in token if c.isalpha()]
    lower, upper = any(c.islower() for c in letters), any(c.isupper() for c in letters)
    before, after = text[max(0, start - 24):start].rstrip(), text[end:end + 16].lstrip()
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    has = (True, size < 12, 12 <= size < 16, 16 <= size < 24, 24 <= size < 40, size >= 40, not letters,
           bool(letters) and all(c in "abcdef" for c in letters), lower and not upper, upper and not lower,
           lower and upper, "@" in token, bool(re.search(r"\d\.\d", token)), "://" in token or token[:4] == "www.",
           token.replace("_", "").replace("-", "").isalnum(), changes < 2, 2 <= changes < 5, changes >= 5,
           digits * 4 > 3 * size, bool(CUE.search(before)), before[-1:] in "=:" and before != "",
           bool(CUE.match(after)), bool(CUE.search(token)), joined, dense, private,
           not digits, size < MIN_LENGTH, bool(NAMED.search(text, max(0, start - 40), start)))
    return [i for i, h in enumerate(has) if h]


def token_runs(text: str) -> Iterator[list[tuple[int, int, list[int]]]]:
    """Runs of neighbouring tokens that may be secrets: ``(start, end, features)`` of each token."""
    found = []
    for m in TOKEN.finditer(text):
        core = CORE.search(m[0])
        if core and len(word := core[0].rstrip(".:!?")) >= MIN_LENGTH and any(c.isdigit() for c in word):
            start = m.start() + core.start()
            found.append((start, start + len(word)))
    dense, private = len(found) * 200 > len(text), "PRIVATE KEY" in text
    found = _with_hinted(text, found)
    run: list[tuple[int, int, list[int]]] = []
    for start, end in found:
        joined = bool(run) and text[run[-1][1]:start].strip() == ""
        if run and not joined:
            yield run
            run = []
        run.append((start, end, _features(text, start, end, joined, dense, private)))
    if run:
        yield run


def _with_hinted(text: str, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``found`` and the other tokens that a cue word or a sign of assignment stands before, in order."""
    hinted, at = [], 0
    for m in HINT.finditer(text):
        start = m.end()
        end = start + len(CORE.match(text, start)[0].rstrip(".:!?"))
        while at < len(found) and found[at][1] <= start:
            at += 1
        apart = at == len(found) or end <= found[at][0]
        if end > start and apart and (not hinted or hinted[-1][1] <= start):
            hinted.append((start, end))
    return sorted(found + hinted) if hinted else found


class SecretTagger:
    """A linear-chain random field over the tags begin, inside and outside."""

    def __init__(self) -> None:
        self.emit = np.zeros((len(FEATURES), 3))
        self.move = np.zeros((3, 3))
        self.move[OUTSIDE, INSIDE] = -np.inf  # a secret starts with its begin

    def fit(self, runs: list[list[list[int]]], tags: list[list[int]], steps: int = 300, rate: float = 0.5,
            penalty: float = 1e-3) -> SecretTagger:
        """Raise the likelihood of ``tags`` given the features of ``runs`` by gradient steps."""
        if not runs:
            self.emit[0, OUTSIDE] = 10.0
            return self
        longest, n = max(map(len, runs)), len(runs)
        x, y = np.zeros((n, longest, len(FEATURES))), np.full((n, longest), -1)
        for i, (run, tag) in enumerate(zip(runs, tags, strict=True)):
            y[i, :len(run)] = tag
            for t, features in enumerate(run):
                x[i, t, features] = 1
        real = y >= 0
        truth = (y[..., None] == np.arange(3)).astype(float)
        moved = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        sums = [np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)]
        allowed = np.isfinite(self.move)
        for _ in range(steps):
            node, pair = self._expected(x, real)
            slopes = [np.einsum("ntf,nta->fa", x, (truth - node) * real[..., None]) / n - penalty * self.emit,
                      np.where(allowed, (moved - pair) / n - penalty * np.where(allowed, self.move, 0), 0)]
            for weights, total, slope in zip((self.emit, self.move), sums, slopes, strict=True):
                total += slope ** 2
                weights += rate * slope / np.sqrt(total)
        return self

    def _expected(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag at each token, and expected number of each tag pair."""
        score, steps = np.exp(np.clip(x @ self.emit, -30, 30)), x.shape[1]
        move = np.exp(self.move)
        forward, backward = np.zeros_like(score), np.ones_like(score)
        forward[:, 0] = score[:, 0] * move[OUTSIDE]
        forward[:, 0] /= forward[:, 0].sum(1, keepdims=True)
        for t in range(1, steps):
            now = (forward[:, t - 1] @ move) * score[:, t]
            forward[:, t] = np.where(real[:, t, None], now / now.sum(1, keepdims=True), forward[:, t - 1])
        for t in range(steps - 2, -1, -1):
            now = (backward[:, t + 1] * score[:, t + 1]) @ move.T
            backward[:, t] = np.where(real[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
        node = forward * backward
        node /= node.sum(2, keepdims=True)
        pair = forward[:, :-1, :, None] * move * (score * backward)[:, 1:, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        return node, (pair * real[:, 1:, None, None]).sum((0, 1))

    def decode(self, run: list[list[int]]) -> list[int]:
        """The best tags of a run (Viterbi); the tokens around it are outside."""
        best, back = self.move[OUTSIDE] + self.emit[run[0]].sum(0), []
        for features in run[1:]:
            paths = best[:, None] + self.move
            back.append(paths.argmax(0))
            best = paths.max(0) + self.emit[features].sum(0)
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[Span]:
        """Findings of the patterns, and the tagger's where no pattern found anything."""
        known = pattern_spans(text)
        added: list[Span] = []
        for run in token_runs(text):
            tags = self.decode([features for *_, features in run])
            for (start, end, _), tag in zip(run, tags, strict=True):
                if tag == BEGIN:
                    added.append(("learned", start, end))
                elif tag == INSIDE and added:
                    added[-1] = ("learned", added[-1][1], end)
        if known:
            added = [s for s in added if not any(s[1] < end and start < s[2] for _, start, end in known)]
        return sorted(known + added, key=_order)


def learn_tagger(documents: DataFrame, sample_rows: int = 20_000) -> SecretTagger:
    """Fit a tagger on about ``sample_rows`` texts, chosen by a hash and labelled by the patterns.

    Where the patterns find nothing in them, the tagger finds nothing either.
    Runs of more than 32 such tokens teach it nothing, and equal runs count 20
    times at most, so that logs with endless numbers do not outweigh the rest.
    """
    share = min(1.0, sample_rows / max(1, documents.count()))
    draw = F.xxhash64("text", F.lit(7)) <= F.lit(min(int(share * 2 ** 64), 2 ** 64 - 1) - 2 ** 63)

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            runs, tags = [], []
            for text in pdf["text"]:
                known = pattern_spans(text)
                for run in token_runs(text):
                    runs.append([features for *_, features in run])
                    inside = [next((k for k, (_, a, b) in enumerate(known) if a < end and start < b), -1)
                              for start, end, _ in run]
                    tags.append([OUTSIDE if k < 0 else INSIDE if t and inside[t - 1] == k else BEGIN
                                 for t, k in enumerate(inside)])
            yield pd.DataFrame({"run": runs, "tags": tags})

    rows = (documents.filter(F.col("text").isNotNull() & draw).select("text")
            .mapInPandas(labelled, "run array<array<int>>, tags array<int>")
            .groupBy("run", "tags").count().collect())
    short = [r for r in rows if len(r["run"]) <= 32]
    weight = [min(r["count"], 20) for r in short]
    runs = [r["run"] for r, n in zip(short, weight, strict=True) for _ in range(n)]
    tags = [r["tags"] for r, n in zip(short, weight, strict=True) for _ in range(n)]
    if any(BEGIN in t for t in tags):
        ordinary = [[f for *_, f in run] for form in ORDINARY for run in token_runs(form)] * 20
        ordinary += [[f for *_, f in run] for form in ORDINARY_VALUES for run in token_runs(form)] * 20
        runs, tags = runs + ordinary, tags + [[OUTSIDE] * len(run) for run in ordinary]
        for form in SECRET_VALUES * 20:
            for run in token_runs(form):
                runs.append([f for *_, f in run])
                tags.append([OUTSIDE] * (len(run) - 1) + [BEGIN if run[-1][1] == len(form) else OUTSIDE])
        return SecretTagger().fit(runs, tags)
    return SecretTagger().fit([], [])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_report(text: Column | str, tagger: SecretTagger) -> Column:
    """Struct of the number of findings per pattern, a checksum over them, and all spans as text.

    Positions count code points. Null is an empty text.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = tagger.spans(text or "")
            base = [s for s in spans if s[0] != "learned"]
            kinds = [k for k, *_ in base]
            rows.append((*(kinds.count(k) for k in KINDS[:3]),
                         hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return report(text)


def without_secrets(text: Column | str, tagger: SecretTagger, mark: str = "[secret]") -> Column:
    """The text with every finding replaced by ``mark``; overlapping findings become one. Null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _redacted(t, tagger.spans(t), mark) for t in texts], dtype=object)
    return redact(text)


def _redacted(text: str, spans: list[Span], mark: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
