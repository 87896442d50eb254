"""Conversations of any known layout as training text with a loss mask.

Records come in many shapes: prompt and completion, instruction with input
and output, lists of messages under different names. The set of a record's field
paths is hashed, and the hash selects a declarative mapping to canonical
turns (role, text). Each turn is then written between marks, with mark-like
strings inside texts escaped, so that the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Layouts: the field paths that make them up, and where each turn's role and text stand. A role in quotes is fixed.
#: ``[]`` marks a list; its turns follow each other.
LAYOUTS = [
    {"role": "role", "text": "text"},
    {"role": "role", "text": "content"},
    {"role": "messages[].role", "text": "messages[].content"},
    {"role": "conversations[].from", "text": "conversations[].value"},
    [("'user'", "prompt"), ("'assistant'", "completion")],
    [("'user'", "prompt"), ("'assistant'", "response")],
    [("'system'", "system"), ("'user'", "prompt"), ("'assistant'", "response")],
    [("'user'", "question"), ("'assistant'", "answer")],
    [("'user'", "instruction"), ("'assistant'", "output")],
    [("'user'", "instruction+input"), ("'assistant'", "output")],
]
#: Names that layouts with the field "from" give the canonical roles; other layouts keep the names they have.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role: string, text: string>>"


def _turn_paths(layout) -> list[tuple[str, str]]:
    return [(layout["role"], layout["text"])] if isinstance(layout, dict) else layout


def _paths_of(layout) -> set[str]:
    return {p for pair in _turn_paths(layout) for part in pair if part[0] != "'" for p in part.split("+")}


def fingerprint(paths: set[str]) -> int:
    """Hash of a set of field paths."""
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


KNOWN = set().union(*map(_paths_of, LAYOUTS))
MAPPINGS = {fingerprint(_paths_of(layout)): _turn_paths(layout) for layout in LAYOUTS}


def field_paths(record, prefix: str = "") -> Iterator[str]:
    """Paths of all leaves of a nested record, list elements as ``[]``."""
    if isinstance(record, dict):
        for name, value in record.items():
            yield from field_paths(value, f"{prefix}.{name}" if prefix else name)
    elif isinstance(record, list):
        for value in record:
            yield from field_paths(value, prefix + "[]")
    else:
        yield prefix


def _values(record, path: str) -> list:
    """Values at ``path``, one for each element of its list."""
    if path[0] == "'":
        return [path.strip("'")]
    if "+" in path:
        return ["\n\n".join(filter(None, (_values(record, p)[0] for p in path.split("+"))))]
    if "[]." in path:
        outer, inner = path.split("[].")
        return [element.get(inner) if isinstance(element, dict) else None for element in record[outer]]
    return [record[path]]


def to_turns(record: dict) -> list[tuple[str, str]] | None:
    """Canonical turns of a record; None if its layout is unknown. Fields that no layout names don't matter."""
    mapping = MAPPINGS.get(fingerprint(KNOWN & set(field_paths(record))))
    if mapping is None:
        return None
    text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    name = lambda role, path: ROLES.get(role, role) if path.endswith(".from") else role
    return [(name(text(role), role_path), text(value)) for role_path, text_path in mapping
            for role, value in zip(_values(record, role_path), _values(record, text_path))]


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns`` to every row of ``records``: the canonical turns of its JSON column ``record``.

    Null fields and texts become empty strings. ``turns`` is null where the
    record is null, isn't a JSON object or has an unknown layout, so nothing is lost silently.
    """

    @F.pandas_udf(TURNS)
    def turns(column):
        def one(text):
            try:
                record = json.loads(text) if text else None
            except ValueError:
                return None
            found = to_turns(record) if isinstance(record, dict) else None
            return None if found is None else [{"role": r, "text": t} for r, t in found]
        return column.map(one)

    return records.withColumn("turns", turns("record"))


# Marks look like <|name|>. Inside texts a backslash goes between "<" and "|", and one more where there are some already.
END = "<|end|>\n"
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and the span of its text in it."""
    name = role.replace("%", "%25").replace("|", "%7C")
    body = escape(text)
    start = len(name) + 5
    return f"<|{name}|>\n{body}{END}", start, start + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a formatted text was made of."""
    return [(m[1].replace("%7C", "|").replace("%25", "%"), unescape(m[2])) for m in TURN.finditer(formatted)]


def format_conversations(records: DataFrame) -> DataFrame:
    """Training text of ``records(conv_id, turn, record)``, a row for each turn.

    Returns conv_id, turn, place (within the record), formatted, loss_start and loss_end. A
    conversation's text is its rows' ``formatted`` in the order of turn and place. The loss
    covers [loss_start, loss_end) of an assistant's turn and nothing (two
    nulls) of others. Records of unknown layout give a row with null ``formatted``.
    """
    piece = "struct<formatted: string, loss_start: int, loss_end: int>"

    @F.pandas_udf(f"array<{piece}>")
    def write(column):
        def one(turns):
            if turns is None:
                return None
            out = []
            for t in turns:
                text, start, end = format_turn(t["role"], t["text"])
                learn = t["role"] == "assistant"
                out.append({"formatted": text, "loss_start": start if learn else None, "loss_end": end if learn else None})
            return out
        return column.map(one)

    return canonical_turns(records).select("conv_id", "turn", F.posexplode_outer(write("turns")).alias("place", "piece")).select(
        "conv_id", "turn", "place", "piece.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, computed from the training text itself.

    Returns for each conversation: conv_id, n_turns, turns_sha256 (role, line feed,
    text, line feed for each turn), loss_chars and loss_sha256 (the texts
    under the loss mask, unescaped) and formatted_chars. A conversation's rows pass through in order and
    only their running hashes are kept, so its length doesn't matter.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        now, state = None, None
        close = lambda: [now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != now:
                    if state is not None:
                        done.append(close())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text or ""):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                if start is not None:
                    learnt = unescape(text[start:end])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode("utf-8", "surrogatepass"))
                state[4] += len(text or "")
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema)], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(close(), schema)], names)

    schema = [to_arrow_type(formatted.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ordered = (formatted.select("conv_id", "turn", "place", "formatted", "loss_start", "loss_end").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "place", "formatted").select("conv_id", "formatted", "loss_start", "loss_end"))
    return ordered.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
