"""Parse stored web pages into nested columns.

A *layout* specifies what to extract from a page and determines the output schema::

    {"links": AllMatches("a.button", {"label": Text(), "target": Attribute("href")})}

produces a column ``links array<struct<label string, target string>>``. This is the only extraction
step that runs in Python, and the raw HTML is not passed downstream.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from forecourt.runtime import ship_package
from forecourt.sources.markup import Page

# Parsed pages use many times their raw size in memory, so a task parses only about this much HTML per batch.
HTML_BYTES_PER_BATCH = 1 << 20


class Reader(Protocol):
    """Extracts one value of Arrow type ``kind`` from an element."""

    kind: pa.DataType

    def read(self, page: Page, element: int): ...


Layout = Mapping[str, Reader]


class Text:
    """Extracts the element's text."""

    kind = pa.string()
    read = staticmethod(Page.text)


class Attribute:
    """Extracts the value of an attribute, or null if it is missing."""

    kind = pa.string()

    def __init__(self, name: str):
        self._name = name

    def read(self, page: Page, element: int) -> str | None:
        return page.attribute(element, self._name)


class _StructReader:
    def __init__(self, layout: Layout):
        self._layout = layout
        self.kind = pa.struct([(name, reader.kind) for name, reader in layout.items()])

    def read(self, page: Page, element: int) -> dict:
        return {
            name: reader.read(page, element) for name, reader in self._layout.items()
        }


class _SelectorReader:
    def __init__(self, selector: str, content: Reader | Layout | None = None):
        self._selector = re.fullmatch(r"(\w+)(.*)", selector).groups()
        self._content = (
            _StructReader(content)
            if isinstance(content, Mapping)
            else content or Text()
        )


class FirstMatch(_SelectorReader):
    """Extracts ``content`` (text by default) from the first descendant matching ``selector``, or null if none does."""

    @property
    def kind(self) -> pa.DataType:
        return self._content.kind

    def read(self, page: Page, element: int):
        matches = page.select(element, *self._selector)
        return self._content.read(page, matches[0]) if matches else None


class AllMatches(_SelectorReader):
    """Extracts ``content`` (text by default) from every descendant matching ``selector`` into an array."""

    @property
    def kind(self) -> pa.DataType:
        return pa.list_(self._content.kind)

    def read(self, page: Page, element: int) -> list:
        return [
            self._content.read(page, match)
            for match in page.select(element, *self._selector)
        ]


class LabelledMatches(_SelectorReader):
    """Extracts a struct with one field per label: the text of the last ``selector`` match assigned to that label.

    An element is assigned to the first of the ``labels`` that its text contains. Nested elements repeat each other's
    text, so rather than building it for each one, its span in the page text is checked against the label offsets.
    """

    def __init__(self, selector: str, labels: Mapping[str, str]):
        super().__init__(selector)
        self._labels = labels
        self.kind = pa.struct(dict.fromkeys(labels.values(), pa.string()))

    @staticmethod
    def _places(label: str, text: str) -> list[int]:
        """Return every start offset of ``label`` in ``text``, followed by ``len(text)`` as a sentinel."""
        offsets = [text.find(label)]
        while offsets[-1] >= 0:
            offsets.append(text.find(label, offsets[-1] + 1))
        return [*offsets[:-1], len(text)]

    def read(self, page: Page, element: int) -> dict[str, str]:
        text, spans = page.extents(page.select(element, *self._selector))
        offsets_by_label = {
            label: self._places(label, text) for label in self._labels if label in text
        }
        span_by_label = {}
        for start, end in spans:
            for label, offsets in offsets_by_label.items():
                if offsets[bisect_left(offsets, start)] + len(label) <= end:
                    span_by_label[label] = start, end
                    break
        return {
            self._labels[label]: text[start:end]
            for label, (start, end) in span_by_label.items()
        }


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of about ``HTML_BYTES_PER_BATCH``, keeping each page whole."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["html"]).fill_null(0), np.int64)
        split_indices = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // HTML_BYTES_PER_BATCH))
            + 1
        )
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)


def scan_pages(pages_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each page, replacing ``html`` with the ``layout`` columns and a ``fetched`` flag.

    Failed fetches (null ``html``) are kept, with ``fetched`` false and nulls in the ``layout`` columns.
    """
    ship_package(pages_df.sparkSession)
    reader = _StructReader(layout)
    flagged_df = pages_df.withColumn("fetched", col("html").isNotNull())
    schema = StructType([field for field in flagged_df.schema if field.name != "html"])
    for field in reader.kind:
        schema.add(field.name, from_arrow_type(field.type))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            documents = batch["html"].to_pylist()
            values = [
                None if html is None else reader.read(Page(html), 0)
                for html in documents
            ]
            columns = (
                batch.drop_columns("html").columns
                + pa.array(values, reader.kind).flatten()
            )
            yield pa.record_batch(columns, names=schema.names)

    return flagged_df.mapInArrow(parse_batches, schema)
