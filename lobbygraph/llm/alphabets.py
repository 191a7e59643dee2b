"""Column expression for sampling a letter from the same Unicode script as a given letter."""

import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import decode, get, lit, lpad, size, split, unhex

# The Unicode planes that contain letters.
CODE_POINTS = range(4 << 16)


def random_same_script_letter(
    letter: Column, rand_below: Callable[[Column], Column]
) -> Column:
    """Sample a lowercase or uncased letter from the script of ``letter``. ``rand_below(n)`` picks from ``[0, n)``."""
    range_starts, alphabet_starts, alphabet_sizes = (
        split(lit(" ".join(map(str, values))), " ").cast("array<int>")
        for values in _build_script_ranges()
    )
    range_index = (
        size(F.filter(range_starts, lambda start: start <= F.ascii(letter))) - 1
    )
    code_point = get(alphabet_starts, range_index) + rand_below(
        get(alphabet_sizes, range_index)
    )
    return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")


@cache
def _build_script_ranges() -> list[tuple[int, ...]]:
    """Return parallel tuples: each script range's first code point, and the start and size of that script's longest run."""
    runs = [
        (script, list(points))
        for script, points in groupby(CODE_POINTS, _get_script)
        if script
    ]
    longest_runs = dict(sorted(runs, key=lambda run: len(run[1])))
    script_ranges = [
        (script, next(group)[1][0])
        for script, group in groupby(runs, lambda run: run[0])
    ]
    return list(
        zip(
            *(
                (start, longest_runs[script][0], len(longest_runs[script]))
                for script, start in script_ranges
            )
        )
    )


def _get_script(point: int) -> tuple[int, str] | None:
    """Return ``(plane, script)`` for a lowercase or uncased letter, otherwise None.

    The script is the first word of the Unicode name. The plane separates common ideographs from rare ones.
    """
    letter = chr(point)
    if letter.isalpha() and letter.upper().lower() == letter:
        return point >> 16, unicodedata.name(letter, "").partition(" ")[0]
    return None
