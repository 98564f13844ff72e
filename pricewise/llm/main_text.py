"""Main text of web pages by a linear-chain conditional random field.

Every text block of a page is main text or not.  Features of the elements around a block and of
its text vote for either; neighbours influence each other.  The weights are learned from labelled
pages, the best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session
from pricewise.llm.html_blocks import Block, Element, page_blocks
from pricewise.llm.labelled_pages import labelled_pages

LENGTHS = (10, 25, 60, 150, 400)


def own_features(block: Block) -> set[str]:
    """Features of a block's text and of the element that holds it."""
    text, size = block.text, len(block.text)
    found = {"any", f"length {sum(size > n for n in LENGTHS)}", f"links {min(4 * block.link_chars // size, 4)}"}
    found.add(f"in {block.inside.tag if block.inside else ''}")
    if text[-1] in ".!?…\"'»”":
        found.add("sentence")
    if "©" in text:
        found.add("copyright")
    return found


def block_features(block: Block) -> set[str]:
    """All features of a block, with the marks of every element around it."""
    found, element = own_features(block), block.inside
    while element:
        found.update(element.marks)
        element = element.outer
    return found


@dataclass
class BlockModel:
    """Log-odds of main text per feature, and of keeping or changing the label between blocks."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]  # [label before][label after]

    def _score_around(self, element: Element | None, known: dict[Element | None, float]) -> float:
        """Summed weights of the marks around a block; each element is added up once per page."""
        path = []
        while element not in known:
            path.append(element)
            element = element.outer
        total = known[element]
        for inner in reversed(path):
            total = known[inner] = total + sum(self.weights.get(m, 0.0) for m in inner.marks)
        return total

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most probable labelling of all blocks together."""
        (stay, enter), (leave, remain) = self.steps
        other, main, back, known = 0.0, 0.0, [], {None: 0.0}
        for k, block in enumerate(blocks):
            score = self._score_around(block.inside, known) + sum(self.weights.get(f, 0.0) for f in own_features(block))
            if k:
                to_other, to_main = (other + stay, main + leave), (other + enter, main + remain)
                back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
                other, main = max(to_other), max(to_main)
            main += score
        found = [main > other] if blocks else []
        for before in reversed(back):
            found.append(before[found[-1]])
        return found[::-1]

    def main_text(self, page: str | None) -> str:
        """Main blocks in page order, one per line."""
        blocks = list(page_blocks(page or ""))
        return "\n".join(block.text for block, main in zip(blocks, self.labels(blocks)) if main)


def train_block_model(
    pages: Iterable[list[tuple[bool, str]]] | None = None, passes: int = 120, ridge: float = 0.0002
) -> BlockModel:
    """Fit the field to pages given as (is main text, markup) parts, by default the built-in ones.

    Maximises the likelihood of whole labellings; forward and backward sums run over all pages at
    once.  A block belongs to the part in which its text starts.
    """
    chains = []
    for parts in pages or labelled_pages():
        ends = np.cumsum([len(markup) for _, markup in parts])
        blocks = list(page_blocks("".join(markup for _, markup in parts)))
        chains.append([(block_features(b), parts[int(np.searchsorted(ends, b.start, "right"))][0]) for b in blocks])
    chains = [chain for chain in chains if chain]
    names = sorted({f for chain in chains for features, _ in chain for f in features})
    number = {name: k for k, name in enumerate(names)}
    width = max(map(len, chains))
    inputs = np.zeros((len(chains), width, len(names)), np.float32)
    goal, real = np.zeros((len(chains), width)), np.zeros((len(chains), width), bool)
    for c, chain in enumerate(chains):
        for k, (features, main) in enumerate(chain):
            inputs[c, k, [number[f] for f in features]] = 1
            goal[c, k], real[c, k] = main, True
    flat, pairs = inputs.reshape(-1, len(names)), real[:, 1:]
    wanted = np.array([[((goal[:, :-1] == a) & (goal[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])

    fit = np.zeros(len(names) + 4)
    first, second = np.zeros_like(fit), np.zeros_like(fit)
    for step in range(1, passes + 1):
        scores = np.zeros((len(chains), width, 2))
        scores[:, :, 1] = (flat @ fit[:-4]).reshape(goal.shape)
        moves = fit[-4:].reshape(2, 2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for k in range(1, width):
            ahead[:, k] += np.logaddexp(ahead[:, k - 1, :1] + moves[0], ahead[:, k - 1, 1:] + moves[1])
        for k in range(width - 2, -1, -1):
            after = scores[:, k + 1] + behind[:, k + 1]
            sums = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            behind[:, k] = np.where(real[:, k + 1, None], sums, 0)
        both = ahead + behind
        total = np.logaddexp(both[:, :, 0], both[:, :, 1])
        chance = np.exp(both[:, :, 1] - total)
        joint = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, :-1, None, None]
        moved = np.where(pairs[:, :, None, None], np.exp(joint), 0).sum((0, 1))
        slope = np.concatenate([flat.T @ np.where(real, chance - goal, 0).ravel(), (moved - wanted).ravel()])
        slope = slope / real.sum() + ridge * fit
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        fit -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    moves = fit[-4:].reshape(2, 2).tolist()
    return BlockModel(dict(zip(names, fit[:-4].tolist())), (tuple(moves[0]), tuple(moves[1])))


def main_text_column(page: Column, model: BlockModel) -> Column:
    """Main text of whole pages; null, empty and textless pages give an empty string."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(page.as_py()) for page in pages], pa.string())

    return extract(page)


def extract_main_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text`` and its length in ``n_chars``.

    Both columns are replaced where they exist; all others and repeated rows stay.
    """
    prepare_session(pages.sparkSession)
    found = pages.withColumn("text", main_text_column(F.col("html"), model or train_block_model()))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
