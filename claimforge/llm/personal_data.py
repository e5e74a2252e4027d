"""Personal data in texts: patterns with checks, and a conditional random field for secrets.

E-mail addresses, IP addresses, card and phone numbers have a form that can be checked.
Passwords, keys and tokens don't. A linear-chain conditional random field finds them by the
shape of a word and its neighbours. It is trained on a small labelled table and decoded
by Viterbi, one position of all lines of a batch at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from claimforge.llm.tasks import map_batches
from claimforge.llm.tokens import batches

KINDS = ("email", "ip", "card", "phone")
#: Labelled sentences read for training.
MOST_SENTENCES = 5_000
STEPS, PENALTY = 200, 5e-4
#: Words whose score a word's features change, counted from the word itself.
REACH = (0, 1, 2, 3, -1)
#: Words that announce a secret, alone or within a name such as API_KEY.
_ABOUT = frozenset("""apikey auth authorization bearer clave contraseña credential credentials kennwort key pass passe
    passphrase passwd password passwort pwd secret token""".split())

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number begins where its digits begin; so long runs of digits are read only once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"[^ \t-\r]+")
_PARTS = re.compile(r"""[^="'()]+""")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def patterned(text: str) -> list[Span]:
    """Spans of the four kinds in ``KINDS``, by kind and start, in code points."""
    out = [("email", *span) for span in _emails(text)]
    if not _DIGITS.search(text):
        return out
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
            out.append(("phone", *m.span()))
    return out


def _announcing(text: str) -> list[str]:
    return [f"about={part}" for part in re.split(r"[\W\d_]+", text.lower()) if part in _ABOUT]


def features(word: str) -> list[str]:
    """Word-shape features: letters and digits become classes, lengths become ranges."""
    about = _announcing(word)
    if word.isalpha() and word.islower():
        return ["lower", f"word={word}", *about]
    plain = word.strip("\"'`.,;:!?()[]{}<>|")
    before, equals, value = plain.rpartition("=")
    value = value.strip("\"'")
    shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "9", value)))
    short = re.sub(r"(.)\1+", r"\1", shape)
    kinds = "".join(sorted(set(shape)))[:6]
    changes = min(sum(a != b for a, b in zip(shape, shape[1:])), 6)
    size = sum(len(value) > limit for limit in (3, 7, 11, 15, 19, 31))
    out = [f"kinds={kinds}", f"size={size}", f"kinds={kinds}/{size}", f"changes={changes}",
           f"short={short[:8]}", f"start={value[:4]}", f"quoted={word[:1] in chr(34) + chr(39)}",
           f"mixed={'9' in shape and 'a' in shape.lower()}/{size > 1}", f"last={word[-1:]}"]
    if equals:
        named = bool(_announcing(before))
        out += [f"name={before.lower()}", f"named={named}", f"named={named}/{bool(value)}"]
    else:
        out += about
        if plain.isalpha():
            out.append(f"word={plain.lower()}")
    if re.fullmatch(r"[0-9a-f]+", value) and "9" in shape and "a" in shape:
        out.append(f"hex={size}")
    return out


@dataclass
class Field:
    """Weights of a linear-chain field; ``weights`` has a row for each known feature.

    A row holds a feature's scores by tag for each word in ``REACH``.
    """

    tags: list[str]
    known: dict[str, int]
    weights: np.ndarray      # (features, reach, tags)
    transitions: np.ndarray  # (tags, tags), from and to

    def word_scores(self, words: list[str]) -> np.ndarray:
        """(words, reach, tags): the sum over each word's features."""
        out = np.zeros((len(words), *self.weights.shape[1:]))
        cache: dict[tuple[int, ...], np.ndarray] = {}
        for i, word in enumerate(words):
            held = tuple(k for name in features(word) if (k := self.known.get(name)) is not None)
            if held not in cache:
                cache[held] = self.weights[list(held)].sum(0)
            out[i] = cache[held]
        return out

    def decode(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best tag of each word. Lines lie end to end in ``scores`` (words, tags)."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        back = np.zeros(scores.shape, np.int8)
        best = scores[starts].copy()
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(longest + 1), "left")
        for t in range(1, longest):  # lines still going on come first
            n = active[t]
            paths = best[:n, :, None] + self.transitions
            at = starts[:n] + t
            back[at] = paths.argmax(1)
            best[:n] = paths.max(1) + scores[at]
        out = np.zeros(len(scores), np.int8)
        last = best.argmax(1)
        out[starts + lengths - 1] = last
        for t in range(longest - 1, 0, -1):
            at = starts[:active[t]] + t
            out[at - 1] = back[at, out[at]]
        return out


def _reached(place: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each entry of ``REACH``: the words that have such a neighbour in their line, and it."""
    at = np.arange(len(place))
    for i, step in enumerate(REACH):
        held = at[(place + step >= 0) & (place + step < size)]
        yield i, held, held + step


def _in_context(words: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Scores by tag of words at ``place`` in lines of ``size`` words, from ``word_scores``."""
    out = np.zeros((len(words), words.shape[2]))
    for i, word, neighbour in _reached(place, size):
        out[neighbour] += words[word, i]
    return out


def train(labelled: DataFrame, most_sentences: int = MOST_SENTENCES) -> Field:
    """Fit on a small table with ``words`` and their ``tags`` (arrays of equal length).

    "O" marks other words. At most ``most_sentences`` rows, in order of their text, are read.
    """
    rows = [row for row in labelled.select("words", "tags").orderBy("words").limit(most_sentences)
            .collect() if row["words"]]
    rows.sort(key=lambda row: -len(row["words"]))  # lines still going on come first
    tags = sorted({tag for row in rows for tag in row["tags"]} | {"O"}, key=lambda tag: (tag != "O", tag))
    k, every = len(tags), sorted({word for row in rows for word in row["words"]})
    held = [features(word) for word in every]
    known = {name: i for i, name in enumerate(sorted({name for names in held for name in names}))}
    weights, moves = np.zeros((len(known), len(REACH), k)), np.zeros((k, k))
    if not rows:
        return Field(tags, known, weights, moves)
    feature = np.array([known[name] for names in held for name in names])
    counts = np.array(list(map(len, held)))
    by_feature = np.argsort(feature, kind="stable")
    owner = np.repeat(np.arange(len(every)), counts)[by_feature]
    first_use = np.searchsorted(feature[by_feature], np.arange(len(known)))
    # Other words are judged by what a word says, not by its shape.
    shapes = np.array([not name.startswith(("about=", "word=")) for name in known])
    number = {word: i for i, word in enumerate(every)}
    word = np.array([number[w] for row in rows for w in row["words"]])
    truth = np.array([tags.index(tag) for row in rows for tag in row["tags"]])
    lengths = np.array([len(row["words"]) for row in rows])
    starts = np.cumsum(lengths) - lengths
    size, place = np.repeat(lengths, lengths), np.arange(len(word)) - np.repeat(starts, lengths)
    inner = np.flatnonzero(place + 1 < size)  # words with another one after them
    taken = np.zeros((k, k))
    np.add.at(taken, (truth[inner], truth[inner + 1]), 1)
    active = [int((lengths > t).sum()) for t in range(lengths[0])]
    memory = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, moves)]
    for step in range(1, STEPS + 1):
        scores = np.add.reduceat(weights[feature], np.cumsum(counts) - counts)
        emit = _in_context(scores[word], place, size)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t, n in enumerate(active[1:], 1):
            at = starts[:n] + t
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves, 1)
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            behind[at - 1] = np.logaddexp.reduce(moves + (emit[at] + behind[at])[:, None], 2)
        total = np.repeat(np.logaddexp.reduce(ahead[starts + lengths - 1], 1), lengths)
        error = np.exp(ahead + behind - total[:, None])
        error[np.arange(len(word)), truth] -= 1
        pairs = ahead[inner][:, :, None] + moves + (emit + behind)[inner + 1][:, None] - total[inner][:, None, None]
        of_word = np.zeros((len(every), len(REACH), k))
        for i, at, neighbour in _reached(place, size):
            for tag in range(k):
                of_word[:, i, tag] = np.bincount(word[at], error[neighbour, tag], len(every))
        slope = np.add.reduceat(of_word[owner], first_use)
        slope[shapes, 1:] = 0
        slopes = (slope + PENALTY * weights * len(rows), np.exp(pairs).sum(0) - taken + PENALTY * moves * len(rows))
        for x, change, (first, second) in zip((weights, moves), slopes, memory, strict=True):  # Adam
            first += 0.1 * (change - first)
            second += 0.01 * (change ** 2 - second)
            x -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Field(tags, known, weights, moves)


# Made-up sentences; {..} marks a slot for a made-up value.
_SENTENCES = """the server uses password={word} for the admin
login with user bob and password={hex} today
token = "{hex}" was found in the log
"token = "{hex}" ends the line
set api_key={hex} before you start
export SECRET_KEY='{mixed}' in the shell
pwd={word} worked on the old host
db_pass: {word}
our key {prefixed} must not be shared
the access key is {prefixed} and it works
secret: {hex} expires soon
the password is {word} for now
his new password was {word}, she said
my passphrase is still {word}
use {word} as the password
sign in with bob and {word} please, the password never changes
Authorization: Bearer {mixed}
send the header Authorization: Bearer {dotted} with it
the api token {prefixed} was revoked
someone left {prefixed} in the chat, that token is void
he wrote {prefixed} into a mail by mistake
root / pwd={word} on the old machine
alice / password={word} for the box
please rotate the token {mixed} today
client_secret={mixed}&scope=read
auth token: {hex}
das neue passwort={hex} gilt ab heute
das Passwort lautet {word} und gilt weiter
der token = "{hex}" ist geheim
le mot de passe est {word} pour le site
la clave es {prefixed} para todos
la contraseña es {word} desde ayer
she paid {price} on {date} for order {number}
call {phone} or write to {mail} about it
from {ip} came {number} requests in {year}
card {card} was charged on {date}
version {version} of the library fixes bug #{number}
see https://example.org/a/{number}?page=2 for more
commit {hex} fixes the build
the fix is in {hex} on the main branch
merged as {hex} last week
sha256: {hex}
the checksum {hex} matches the file
md5sum gives {hex} for the archive
request {uuid} took {number} ms
session id {uuid} was closed
file report_{number}.csv has {number} rows
color #{short} and size {number}px
flight {code} leaves at 10:45 from gate B{year}
the a4 paper and the mp3 player of room {code}
he passed test {code} on {date}
the key point of chapter {number} is simple
press the key F{year} to go on
the token ring of {year} was slow
the password must have {number} letters
the password is too short
the password was changed on {date}
the secret of good bread is time
Licensed under CC BY-NC 4.0. All rights reserved.
The Quick Brown Fox, and others, ran away.
He left. Nobody Knew. Éventuellement, Mañana. Überall.
Strange. Tomorrow the password. Yesterday, Everything!
the iPhone{year} and the table orders{number} are new
the key is Somewhere. Perhaps. Under the Doormat.
THIS IS ALL VERY LOUD!! REALLY LOUD!!
the&&& of%%% and### in$$$ to***
one | two | Three | four. | five,
token of thanks, a key moment, password rules
die Übung für große Häuser
el niño comió piña y más
où est la forêt près d'ici""".split("\n")
_SECRETS = ("word", "hex", "mixed", "prefixed", "dotted")
_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-", "glpat-", "AIza")
_BASES = "dragon Summer monkey rex sunshine Hawk coffee Berlin tiger blue Cat letmein pizza Oak admin Star".split()


def _values(seed: str, i: int) -> dict[str, str]:
    """Made-up values for the slots of a sentence, from 64 hex digits."""
    number = str(int(seed, 16))
    mixed = re.sub(r"[^A-Za-z0-9]", "", base64.b64encode(bytes.fromhex(seed)).decode())
    base, mark = _BASES[int(seed[0], 16) % len(_BASES)], "!$#-_&@%"[int(seed[1], 16) % 8]
    digits = number[:1 + int(seed[2], 16) % 4]
    word = (f"{base}{digits}", f"{base}{mark}{digits}", f"{seed[3:5]}{mark}{mixed[:6]}{digits}", f"{mixed[:9]}{digits}",
            f"{base[:2]}{number[0]}{base[2:]}{mark}{digits}")[int(seed[5], 16) % 5]
    upper = "".join(chr(65 + int(c, 16)) if c.isdigit() else str(int(c, 16) - 8) for c in seed)
    prefix = _PREFIXES[i % len(_PREFIXES)]
    return {"word": word, "hex": seed[:(12, 16, 20, 32, 40, 64, 7, 24)[i % 8]], "mixed": mixed[:20 + i],
            "prefixed": prefix + (upper[:16] if prefix == "AKIA" else mixed[:30]),
            "dotted": f"eyJ{mixed[:17]}.{mixed[17:30]}.{mixed[30:]}",
            "price": f"{number[:2]}.{number[2:4]}", "date": f"2024-0{1 + i % 9}-1{i % 10}", "short": seed[:6],
            "number": number[:2 + i % 6], "year": number[:1 + i % 4], "card": number[:16], "code": f"{upper[0]}{number[:2 + i % 3]}",
            "version": f"{i}.{number[0]}.1", "phone": f"+1 555 {number[:7]}", "mail": f"a{i}.b@example.org",
            "uuid": "-".join((seed[:8], seed[8:12], seed[12:16], seed[16:20], seed[20:32])), "ip": f"10.{i}.{number[0]}.7"}


def filled(sentence: str, seed: str, i: int) -> tuple[list[str], list[str]]:
    """Words and tags of a sentence with its slots filled."""
    words, tags = [], []
    # Hex digits are a secret only where something says so, but some prefixes always are.
    plain = not _announcing(re.sub(r"\{\w+\}", "", sentence))
    values = _values(seed, i)
    for word in sentence.split(" "):
        secret = any("{" + name + "}" in word for name in (_SECRETS if not plain else ("prefixed",)))
        parts = re.sub(r"\{(\w+)\}", lambda m: values[m[1]], word).split(" ")
        words += parts
        tags += ["secret" if secret else "O"] * len(parts)
    return words, tags


def examples(spark: SparkSession, copies: int = 24) -> DataFrame:
    """The built-in labelled table (words, tags): sentences with made-up secrets and numbers."""
    rows = [filled(sentence, hashlib.sha256(f"{i}/{j}".encode()).hexdigest(), i)
            for i in range(copies) for j, sentence in enumerate(_SENTENCES)]
    return spark.createDataFrame(rows, "words array<string>, tags array<string>")


def _value(line: str, start: int, end: int) -> tuple[int, int]:
    """The value in a word such as name="value": its longest part after an equals sign, without closing marks."""
    inside = line.find("=", start, end - 1) + 1 or start
    parts = [part.span() for part in _PARTS.finditer(line, inside, end)]
    a, b = max(parts, key=lambda span: span[1] - span[0], default=(start, end))
    return a, a + (len(line[a:b].rstrip(".,;:!?")) or b - a)


def _tagged(texts: list[str], model: Field) -> list[list[Span]]:
    """Spans that the field finds in each text; each of its lines is a sequence of words."""
    lines = [line for text in texts for line in text.split("\n")]
    line_text = np.repeat(np.arange(len(texts)), [text.count("\n") + 1 for text in texts])
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(lines, pa.large_string())))
    coded = lists.flatten().dictionary_encode()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    starts, lengths = ends[:-1], np.diff(ends)
    held = lengths > 0
    out: list[list[Span]] = [[] for _ in texts]
    if not held.any():
        return out
    size = np.repeat(lengths, lengths)
    place = np.arange(ends[-1]) - np.repeat(starts, lengths)
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    scores = model.word_scores(words)[coded.indices.to_numpy()]
    tags = model.decode(_in_context(scores, place, size), starts[held], lengths[held])
    marked = np.flatnonzero(tags)
    where = np.searchsorted(ends, marked, "right") - 1
    begins = np.concatenate([[0], np.cumsum([len(line) + 1 for line in lines])])
    text_begins = begins[np.searchsorted(line_text, np.arange(len(texts)))]
    for line in np.unique(where).tolist():
        text = int(line_text[line])
        shift = int(begins[line] - text_begins[text])
        places = [m.span() for m in _WORD.finditer(lines[line])]
        for word in (marked[where == line] - starts[line]).tolist():
            span = _value(lines[line], *places[word])
            out[text].append((model.tags[tags[starts[line] + word]], span[0] + shift, span[1] + shift))
    return out


def find(docs: DataFrame, model: Field) -> DataFrame:
    """(doc_id, spans): personal data in every whole text; null texts count as empty.

    Spans (kind, start, end) are in code points, by kind as in ``KINDS``, others last, then by
    start. The field adds spans of kinds that have no pattern where no pattern matched.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # as small as its table

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(**shared.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in parts:
            texts = [text or "" for text in part.column(1).to_pylist()]
            for some in batches(texts, 4_000_000):
                rows = []
                for text, tagged in zip(texts[some], _tagged(texts[some], field), strict=True):
                    sure = patterned(text)
                    rows.append([dict(zip(("kind", "start", "end"), span, strict=True)) for span in sure + [
                        new for new in tagged if new[0] not in KINDS
                        and not any(new[1] < end and start < new[2] for _, start, end in sure)]])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(some.start, some.stop - some.start), pa.array(rows, kind)],
                    ["doc_id", "spans"])

    return docs.select("doc_id", "text").transform(map_batches, run, "doc_id long, spans array<struct<kind string, start long, end long>>")
