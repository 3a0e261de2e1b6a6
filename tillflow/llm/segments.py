"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The token range ``[start, end)``, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the tokens' scores."""
        return self.after - self.before


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return a sequence's maximal segments in order, given only its positive scores.

    ``hits`` are ``(position, score)`` pairs in ascending position order. All other tokens score
    ``background``, which must be negative. A segment is maximal if it scores higher than all its
    proper subsegments and is not contained in another segment with that property.
    """
    segments: list[Segment] = []
    # Skip pointers: for each segment, the nearest earlier one with a lower starting cumulative score.
    skip_links: list[int] = []
    cumulative_score, end = 0.0, 0
    for position, score in hits:
        score_before = cumulative_score + background * (position - end)
        cumulative_score = score_before + score
        end = position + 1
        segment = Segment(position, end, score_before, cumulative_score)
        prev_index = len(segments) - 1
        while prev_index >= 0:
            previous = segments[prev_index]
            if previous.before >= segment.before:
                prev_index = skip_links[prev_index]
            elif previous.after < segment.after:
                segment = Segment(
                    previous.start, segment.end, previous.before, segment.after
                )
                merge_index = prev_index
                prev_index = skip_links[prev_index]
                del segments[merge_index:], skip_links[merge_index:]
            else:
                break
        segments.append(segment)
        skip_links.append(prev_index)
    return segments
