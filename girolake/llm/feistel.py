"""Keyed permutations as Spark SQL expressions, built from Feistel rounds.

A round adds a hash of one half of a value to its other half. Subtraction inverts it, so the
rounds form a permutation for any hash function. See Black and Rogaway, "Ciphers with arbitrary
finite domains" (CT-RSA 2002).
"""

from collections.abc import Callable
from dataclasses import dataclass

from girolake.functions import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of keyed permutations, or their inverses.

    Attributes:
        keyed_hash: Builds a 64-bit hash expression from a list of SQL arguments.
        inverse: Whether to run the rounds in reverse.
    """

    keyed_hash: Callable[[str], str]
    inverse: bool = False

    def number(self, value: str, size: str) -> str:
        """Permute the integers in ``[0, size)``, where ``size`` may be up to about 10^13.

        The rounds operate on a grid that exceeds ``size`` by fewer than ``sqrt(size)`` cells.
        Out-of-range results are permuted again until they are in range (cycle walking). No extra
        cell can be visited twice, so the number of extra cells bounds the iterations.
        """
        step = f"if(landed < total, landed, {self._on_grid('landed')})"
        extra_cells = "int(height * width - total)"
        cycle_walk = f"aggregate(array_repeat(0, {extra_cells}), first_cell, (landed, attempt) -> {step})"
        return let(
            f"if(first_cell < total, first_cell, {cycle_walk})",
            total=f"bigint({size})",
            height="ceil(sqrt(total))",
            width="(total + height - 1) DIV height",
            first_cell=self._on_grid(f"bigint({value})"),
        )

    def digits(self, digits: str, radices: str) -> str:
        """Permute mixed-radix arrays of any length, where each digit is below its own radix.

        The Feistel halves are the digits at even and odd indices.
        """
        is_active_half = "place % 2 = turn % 2"
        other_half = f"string(filter(held, (digit, place) -> NOT {is_active_half}))"
        shift = f"pmod(xxhash64(pad, place), {radices}[place])"
        shifted = (
            f"int(pmod(digit {'-' if self.inverse else '+'} {shift}, {radices}[place]))"
        )
        round_expr = let(
            f"transform(held, (digit, place) -> if({is_active_half}, {shifted}, digit))",
            pad=self.keyed_hash(f"turn, string({radices}), {other_half}"),
        )
        return f"aggregate({self._turns()}, {digits}, (held, turn) -> {round_expr})"

    def _on_grid(self, value: str) -> str:
        if self.inverse:
            shift = f"pmod({self.keyed_hash('turn, cell DIV height')}, height)"
            round_expr = f"pmod(cell - {shift}, height) * width + cell DIV height"
        else:
            shift = f"pmod({self.keyed_hash('turn, cell % width')}, height)"
            round_expr = (
                f"cell % width * height + pmod(cell DIV width + {shift}, height)"
            )
        return f"aggregate({self._turns()}, {value}, (cell, turn) -> {round_expr})"

    def _turns(self) -> str:
        return f"sequence({ROUNDS}, 1)" if self.inverse else f"sequence(1, {ROUNDS})"
