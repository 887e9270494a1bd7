"""Repair of conversations that lost their structure, with the fewest and lightest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Each turn can be kept, given another role or deleted, and empty turns can
be inserted. "The first i turns are repaired, and the last role is r" is an item of a
weighted deduction: an item and an edit of the next turn yield a further item. An
agenda holds the items found so far and settles the lightest first (Knuth's
generalisation of Dijkstra's algorithm), until the whole conversation is settled.
Weights are pairs of cost and edits so far, so equal costs are decided by the edits' letters.
"""

from __future__ import annotations

import heapq
import os.path
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# Role of the last turn ("" before the first), and what may follow it.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def next_role(last: str) -> str:
    """The role that a changed or inserted turn takes after ``last``."""
    return "a" if last == "u" else "u"


def edits_of(turn: str) -> list[tuple[int, str, str | None]]:
    """The edits that a turn allows: cost, letter, and the role it keeps (None: any).

    A turn is given as its role's initial and a mark: ``!`` has to go, ``~`` is cut short, ``.`` is whole.
    """
    initial, mark = turn[:-1], turn[-1]
    if mark == "!":
        return [(COSTS[DELETE], DELETE, None)]
    extra = TRUNCATED_COST if mark == "~" else 0
    kept = (COSTS[KEEP] + extra, KEEP, initial)
    return [kept, (COSTS[REROLE] + extra, REROLE, None), (COSTS[DELETE], DELETE, None)]


def lightest_repairs(turns: tuple[str, ...], starts: tuple[tuple[str, int, str], ...], last: bool) -> list[tuple[str, int, str]]:
    """The lightest repair of ``turns`` for each role they can end with: role, cost and edits.

    ``starts`` are repairs of the turns before, in the same form. For the ``last``
    turns of a conversation only the lightest complete repair is returned.
    """
    agenda = [(cost, edits, 0, role) for role, cost, edits in starts]
    heapq.heapify(agenda)
    allowed, settled, ends = [edits_of(t) for t in turns], set(), []
    while agenda:
        cost, edits, i, role = heapq.heappop(agenda)
        if (i, role) in settled:
            continue
        settled.add((i, role))
        if i == len(turns):
            if not last or role in COMPLETE:
                ends.append((role, cost, edits))
                if last or len(ends) == len(FOLLOWS):
                    break
        else:
            for extra, letter, keeps in allowed[i]:
                after = role if letter == DELETE else keeps if letter == KEEP else next_role(role)
                if letter == DELETE or (after and after in FOLLOWS[role]):
                    heapq.heappush(agenda, (cost + extra, edits + letter, i + 1, after))
        heapq.heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, i, next_role(role)))
    return ends


def whole_repair(turns: tuple[str, ...]) -> list[tuple[str, int, str]]:
    """The lightest complete repair of a whole conversation."""
    return lightest_repairs(turns, (("", 0, ""),), True)


class Conversation:
    """Repairs the turns of one conversation as they come; holds only those whose edits are still open."""

    def __init__(self, key: str | None, whole=whole_repair):
        self.key, self.whole, self.place, self.role = key, whole, 0, ""
        self.open: list[tuple] = []
        self.starts: list[tuple[str, int, str]] = [("", 0, "")]
        self.new = 0

    def add(self, row: tuple, out: list[tuple], block: int) -> None:
        self.open.append(row)
        self.new += 1
        if self.new == block:
            self._settle(False, out)

    def finish(self, out: list[tuple]) -> None:
        self._settle(True, out)

    def _settle(self, last: bool, out: list[tuple]) -> None:
        """Repair the new turns, then apply the edits in which all repairs that may still win agree."""
        turns = tuple(row.code for row in self.open[len(self.open) - self.new :])
        whole = last and self.starts == [("", 0, "")]
        self.starts = self.whole(turns) if whole else lightest_repairs(turns, tuple(self.starts), last)
        self.new = 0
        agreed = os.path.commonprefix([edits for _, _, edits in self.starts])
        at = 0
        for letter in agreed:
            row = None if letter == INSERT else self.open[at]
            at += letter != INSERT
            if letter == KEEP:
                self.role = row.code[:-1]
                role, text = row.role, row.text
            elif letter == DELETE:
                role = text = None
            else:
                self.role = next_role(self.role)
                role, text = ROLES[self.role], row.text if row else ""
            out.append((self.key, self.place, letter, row.turn if row else None, role, text, row.code[-1] == "~" if row else False))
            self.place += 1
        self.open = self.open[at:]
        self.starts = [(role, cost, edits[len(agreed) :]) for role, cost, edits in self.starts]


def find_faults(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every turn with its ``fault`` (``blank``, ``duplicate``, ``truncated`` or null) and its ``copy`` number.

    Columns: ``id``, ``turn``, ``role``, ``text``, ``copy``, ``fault``. A duplicate has the role and the text of an
    earlier turn of its conversation. Null roles and texts count as empty. Rows of one conversation lie in
    one partition, in order: null turns first, equal ones by role and text.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    spread = rows.withColumn("digest", F.unhex(F.md5("text"))).repartition("id")
    same = Window.partitionBy("id", "role", "digest").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    numbered = spread.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    return numbered.sortWithinPartitions("id", "turn", "role", "digest", "copy").drop("digest")


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", block: int = 256
) -> DataFrame:
    """The edits that repair each conversation at the least cost, one row each, in the order of ``place``.

    ``edit`` is K (keep), R (other role), D (delete) or I (insert an empty turn); ``role`` and ``text`` are those of the
    repaired turn, null where it is deleted, ``cost`` what the edit costs. Blank and duplicate turns have to be deleted;
    a truncated one costs extra unless it is. Of repairs that cost the same the one whose edits come first in
    alphabetical order is taken. See ``find_faults`` for nulls and ties; rows with a null id are one conversation.

    Turns are read in order, ``block`` at a time, and leave memory as soon as their edits are certain, so a
    conversation may be of any length. Other columns are not read.
    """

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["id", "place", "edit", "turn", "role", "text", "truncated"]
        # Most conversations are short, and many have the same roles and faults.
        known = lru_cache(100_000)(whole_repair)
        current, out = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if current is None or row.id != current.key:
                    if current:
                        current.finish(out)
                    current = Conversation(row.id, known)
                current.add(row, out, block)
            if out:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if current:
            current.finish(out)
            yield pd.DataFrame(out, columns=columns)

    found = find_faults(turns, id_col, turn_col, role_col, text_col)
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "!").when(F.col("fault") == "truncated", "~").otherwise(".")
    # Ids and turns pass as text, which has a null of its own; the order is that of the rows.
    coded = found.select(
        F.col("id").cast("string"), F.col("turn").cast("string"), "role", "text", F.concat(F.substring("role", 1, 1), mark).alias("code")
    )
    schema = "id string, place long, edit string, turn string, role string, text string, truncated boolean"
    cost = F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair])[F.col("edit")]
    extra = F.when(F.col("truncated") & (F.col("edit") != DELETE), TRUNCATED_COST).otherwise(0)
    kinds = {c: turns.schema[c].dataType for c in (id_col, turn_col)}
    return coded.mapInPandas(repair, schema).select(
        F.col("id").cast(kinds[id_col]).alias(id_col),
        "place",
        "edit",
        F.col("turn").cast(kinds[turn_col]).alias(turn_col),
        F.col("role").alias(role_col),
        F.col("text").alias(text_col),
        (cost + extra).alias("cost"),
    )
