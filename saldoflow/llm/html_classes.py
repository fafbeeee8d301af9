"""Per-host templates as token equivalence classes, with validation of their nesting on a page."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from operator import attrgetter


@dataclass(frozen=True)
class TemplateToken:
    """A template token and its host-level statistics.

    `place` is the sort key within a class. `stories` is a lower bound on the number of distinct
    articles the token appears with. `repeats` is true if its count varies between pages. For a role,
    `chars` is the mean text length per page, and `fresh_chars` is the portion unique to one article.
    """

    token: int
    role: int
    class_id: int
    place: int
    stories: int
    repeats: bool
    chars: float
    fresh_chars: float


class Template:
    """The equivalence classes of one host. Empty if no template was inferred for the host."""

    def __init__(self, members: Iterable[TemplateToken] = ()) -> None:
        self.members = {member.token: member for member in members}
        self.classes: dict[int, list[int]] = {}
        for member in sorted(self.members.values(), key=attrgetter("place", "token")):
            self.classes.setdefault(member.class_id, []).append(member.token)

    def misnested_classes(self, tokens: Iterable[int]) -> set[int]:
        """Return the IDs of classes that are out of order, misnested or incomplete on a page."""
        invalid_ids: set[int] = set()
        open_spans: dict[int, int] = {}
        for member in filter(None, map(self.members.get, tokens)):
            class_id = member.class_id
            num_matched = open_spans.get(member.class_id, 0)
            if (
                class_id in invalid_ids
                or self.classes[class_id][num_matched] != member.token
            ):
                invalid_ids.add(class_id)
                open_spans.pop(class_id, None)
                continue
            open_spans[class_id] = num_matched + 1
            while next(reversed(open_spans)) != class_id:
                invalid_ids.add(open_spans.popitem()[0])
            if num_matched + 1 == len(self.classes[class_id]):
                open_spans.popitem()
        return invalid_ids | open_spans.keys()
