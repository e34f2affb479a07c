"""Main text of web pages, by a graphical model over the page's tree.

Every block element is a node with an unknown label: article text or not.  The
node's own features (tag, names in its attributes, length, share of links) give
evidence, and potentials between parent and child say how labels carry over.
Messages passed up and then down the tree yield each node's exact marginal
probability.  All weights are learned from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.llm.layouts import labelled_pages
from sparkclassify.sources.tables import read_table

PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
NAME = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")

#: Elements that start a block of their own; all others are part of the text around them.
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul").split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("audio button canvas datalist head iframe math noscript object option script select style svg template "
                   "textarea title video".split())
RAW = frozenset("script style textarea title iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Blocks that end an open element of the same group.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
LISTS = frozenset("ul ol dl table".split())

#: Groups of words in class, id and role that name the purpose of an element.
PURPOSES = {
    "article": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination pager tabs toc",
    "edge": "banner bottom contentinfo copyright foot footer head header legal masthead top",
    "side": "aside complementary more recommended related sidebar widget",
    "advert": "ad ads advert advertisement promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr modal notice overlay popup",
    "talk": "comment comments discussion disqus replies reply respond responses",
    "action": "form login newsletter search share sharing signup social subscribe tags meta byline",
}
PURPOSE_OF = {word: name for name, words in PURPOSES.items() for word in words.split()}


@dataclass
class Node:
    """A block element: its parent's number, its own text pieces and what is known of it."""

    parent: int
    tag: str
    names: tuple[str, ...]
    marked: bool | None = None
    pieces: list[tuple[int, str]] = field(default_factory=list)
    letters: int = 0
    linked: int = 0


def purposes(attributes: str) -> tuple[str, ...]:
    """Purposes named by an element's class, id and role."""
    found = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            found.update((PURPOSE_OF[w.lower()], None) for w in NAME.findall("".join(values)) if w.lower() in PURPOSE_OF)
    return tuple(found)


def parse_page(page: str) -> list[Node]:
    """The block elements of a page, parents first; broken markup is closed where it must end."""
    nodes = [Node(-1, "root", ())]
    open_: list[tuple[str, int]] = [("root", 0)]  # elements that are open, with the node they belong to
    # Where each tag, and any block, stands among them: looking these up keeps deep, broken pages linear.
    places: dict[str, list[int]] = defaultdict(list)
    blocks: list[int] = []
    hidden = links = order = at = 0
    run: list[str] = []

    def flush() -> None:
        nonlocal order
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            nodes[open_[-1][1]].pieces.append((order, text))
            order += 1

    def close(index: int) -> None:
        nonlocal hidden, links
        for tag, _ in open_[index:]:
            hidden -= tag in HIDDEN
            links -= tag == "a"
            places[tag].pop()
            if tag in BLOCKS:
                blocks.pop()
        del open_[index:]

    def innermost(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def say(text: str) -> None:
        if hidden or not text:
            return
        text = html.unescape(text)
        run.append(text)
        node = nodes[open_[-1][1]]
        node.letters += len(text)
        node.linked += len(text) if links else 0

    size = len(page)
    while at < size:
        match = PIECE.search(page, at)
        if not match:
            say(page[at:])
            break
        say(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag, block = match[2].lower(), match[2].lower() in BLOCKS
        if match[1]:
            index = innermost((tag,))
            if block and not hidden:
                flush()
            if index:
                close(index)
            continue
        if tag in VOID:
            if not hidden:
                flush() if tag == "hr" else run.append(" ")
            continue
        if block and not hidden:
            flush()
            ended = innermost(("p", *ENDS.get(tag, ())))
            if ended and ended >= (innermost(LISTS) if tag in ENDS else blocks[-1]):
                close(ended)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else size
        node = open_[-1][1]
        if block and not hidden:
            marks = re.search(r"data-(main|other)", match[3])
            nodes.append(Node(node, tag, purposes(match[3]) if match[3] else (), marks and marks[1] == "main"))
            node = len(nodes) - 1
        places[tag].append(len(open_))
        if block:
            blocks.append(len(open_))
        open_.append((tag, node))
        hidden += tag in HIDDEN
        links += tag == "a"
    flush()
    return nodes


def node_features(node: Node) -> list[str]:
    """What a node says about itself."""
    found = [f"tag {node.tag}", *(f"names {n}" for n in node.names)]
    if node.letters:
        found.append(f"length {min(7, int(math.log2(1 + node.letters / 8)))}")
        found.append(f"links {round(3 * node.linked / node.letters)}")
    return found


def bond(node: Node) -> str:
    """The kind of tie to the parent: elements with a purpose differ from it more often."""
    return node.tag if node.tag in ("article", "aside", "footer", "form", "header", "main", "nav") else \
        f"names {node.names[0]}" if node.names else "plain"


@dataclass(frozen=True)
class PageModel:
    """Log-odds of features, and log-potentials of (parent label, own label) for each kind of tie."""

    bias: float
    weights: dict[str, float]
    ties: dict[str, tuple[tuple[float, float], tuple[float, float]]]


def _add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _probability(no: float, yes: float) -> float:
    return 1 / (1 + math.exp(max(-700.0, min(700.0, no - yes))))


def pass_messages(evidence: list[float], parents: list[int], ties: list[tuple],
                  pairs: list[tuple[float, float, float]] | None = None) -> list[float]:
    """Exact marginals of a tree whose root is no article text, by messages up and then down.

    ``evidence`` is each node's log-odds, ``ties[i][a][b]`` the log-potential of node
    i having label b under a parent with label a.  ``pairs`` receives, for each node
    but the root, the probabilities of (parent no, own yes), (yes, no) and (yes, yes).
    """
    no, yes = [0.0] * len(evidence), list(evidence)
    up = [(0.0, 0.0)] * len(evidence)
    for i in range(len(evidence) - 1, 0, -1):
        (a, b), (c, d) = ties[i]
        up[i] = _add(a + no[i], b + yes[i]), _add(c + no[i], d + yes[i])
        no[parents[i]] += up[i][0]
        yes[parents[i]] += up[i][1]
    yes[0] = no[0] - 50
    for i in range(1, len(evidence)):
        (a, b), (c, d) = ties[i]
        above_no, above_yes = no[parents[i]] - up[i][0], yes[parents[i]] - up[i][1]
        top = max(above_no, above_yes)
        above_no, above_yes = above_no - top, above_yes - top
        down_no, down_yes = _add(a + above_no, c + above_yes), _add(b + above_no, d + above_yes)
        if pairs is not None:
            whole = _add(no[i] + down_no, yes[i] + down_yes)
            pairs.append((math.exp(above_no + b + yes[i] - whole), math.exp(above_yes + c + no[i] - whole),
                          math.exp(above_yes + d + yes[i] - whole)))
        no[i] += down_no
        yes[i] += down_yes
    return [_probability(a, b) for a, b in zip(no, yes)]


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """Probability of each node to be article text."""
    return pass_messages([model.bias + sum(model.weights.get(f, 0.0) for f in node_features(n)) for n in nodes],
                         [n.parent for n in nodes], [model.ties.get(bond(n), model.ties["plain"]) for n in nodes])


def fit_pages(pages: Iterable[str], penalty: float = 0.003, rounds: int = 150) -> PageModel:
    """Train on pages whose article elements carry ``data-main``, exceptions inside ``data-other``.

    Gradient ascent on the pages' log-likelihood: each round compares how often
    features and label pairs occur with how often the model expects them.
    """
    columns: dict[str, int] = {"bias": 0}
    kinds: dict[str, int] = {"plain": 0}
    trees, truth, pair_truth = [], [], []
    for page in pages:
        nodes, known = parse_page(page), [False]
        for node in nodes[1:]:
            known.append(known[node.parent] if node.marked is None else node.marked)
        rows = [[0, *(columns.setdefault(f, len(columns)) for f in node_features(n))] for n in nodes]
        trees.append((rows, [n.parent for n in nodes], [kinds.setdefault(bond(n), len(kinds)) for n in nodes]))
        truth += known
        pair_truth += [(not known[n.parent] and k, known[n.parent] and not k, known[n.parent] and k)
                       for n, k in zip(nodes[1:], known[1:])]
    width = max(len(r) for rows, _, _ in trees for r in rows)
    table = np.array([r + [len(columns)] * (width - len(r)) for rows, _, _ in trees for r in rows])
    kind = np.array([k for _, _, ks in trees for k in ks[1:]])
    y, pair_y = np.array(truth, float), np.array(pair_truth, float)
    weights, ties = np.zeros(len(columns) + 1), np.zeros((len(kinds), 3))
    speeds = [np.full(weights.shape, 0.1), np.full(ties.shape, 0.1)]
    before = [np.zeros(weights.shape), np.zeros(ties.shape)]
    for _ in range(rounds):
        evidence = weights[table].sum(1).tolist()
        potentials = [((0.0, t[0]), (t[1], t[2])) for t in ties.tolist()]
        expected, pairs, at = [], [], 0
        for rows, parents, own in trees:
            expected += pass_messages(evidence[at:at + len(rows)], parents, [potentials[k] for k in own], pairs)
            at += len(rows)
        slopes = [np.zeros(weights.shape), np.zeros(ties.shape)]
        np.add.at(slopes[0], table, (y - np.array(expected))[:, None])
        np.add.at(slopes[1], kind, pair_y - np.array(pairs))
        for values, slope, speed, last in zip((weights, ties), slopes, speeds, before):
            slope -= penalty * len(trees) * values
            # Steps grow while a slope keeps its sign and shrink when it turns.
            speed *= np.where(slope * last > 0, 1.2, np.where(slope * last < 0, 0.5, 1))
            np.clip(speed, 1e-4, 0.5, out=speed)
            values += np.sign(slope) * speed
            last[:] = slope
        weights[-1] = 0
    return PageModel(float(weights[0]), {f: float(weights[i]) for f, i in columns.items() if i},
                     {k: ((0.0, float(ties[i, 0])), (float(ties[i, 1]), float(ties[i, 2]))) for k, i in kinds.items()})


def main_text(page: str | None, model: PageModel) -> str:
    """The article's blocks in page order, one to a line; empty if there are none."""
    nodes = parse_page(page or "")
    kept = [piece for node, p in zip(nodes, marginals(nodes, model)) if p > 0.5 for piece in node.pieces]
    return "\n".join(text for _, text in sorted(kept))


def extract_text(page: Column | str, model: PageModel) -> Column:
    """Main text of an HTML page; empty for null and for pages without an article."""
    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(p.as_py(), model) for p in batch], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    texts = read_table(spark, root, "pages").select(
        "page_id", "url", extract_text("html", fit_pages(labelled_pages())).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
