"""BPMN and PNML files held as text in a column, read into rows for their nodes and edges."""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

BPMN_NODE = re.compile(r"task|subProcess|callActivity|\w*(Task|Gateway|Event)")
BPMN_EDGES = ("sequenceFlow", "messageFlow")
COLUMNS = {"element_id": "string", "kind": "string", "name": "string", "source": "string", "target": "string",
           "attached_to": "string", "tokens": "int", "weight": "int", "error": "string"}


def _text(element: ElementTree.Element, space: str, child: str) -> str | None:
    found = element.find(f"{space}{child}/{space}text")
    return None if found is None else "".join(found.itertext()).strip() or None


def _number(text: str | None, default: int) -> int:
    found = re.findall(r"\d+", text or "")  # some tools write the token's colour first
    return int(found[-1]) if found else default


def elements(xml: str) -> Iterator[dict]:
    """The nodes and edges of one file; text that is not well-formed gives one row with an error."""
    try:
        root = ElementTree.fromstring(xml.lstrip("﻿"))
    except ElementTree.ParseError as fault:
        yield {"error": str(fault)}
        return
    space = root.tag[:root.tag.find("}") + 1]
    is_net = root.tag[len(space):] == "pnml"
    for element in root.iter():
        tag = element.tag[len(space):]
        if not element.tag.startswith(space) or "}" in tag:
            continue
        row = {"element_id": element.get("id"), "kind": re.sub(r"(?<!^)(?=[A-Z])", "_", tag).lower()}
        if is_net and tag in ("place", "transition", "arc"):
            row["name"] = _text(element, space, "name")
            if tag == "place":
                row["tokens"] = _number(_text(element, space, "initialMarking"), 0)
            elif tag == "arc":
                row |= {"source": element.get("source"), "target": element.get("target"),
                        "weight": _number(_text(element, space, "inscription"), 1)}
            yield row
        elif not is_net and (tag in BPMN_EDGES or BPMN_NODE.fullmatch(tag)):
            yield row | {"name": (element.get("name") or "").strip() or None, "source": element.get("sourceRef"),
                         "target": element.get("targetRef"), "attached_to": element.get("attachedToRef")}


def model_elements(files: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per node and edge of each file, and one with an `error` for each file that is not well-formed XML."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "int": pa.int32()}
        for batch in batches:
            for at in range(0, len(batch), 100):
                ids, rows = [], []
                for number, xml in enumerate(batch.column(text_column).slice(at, 100).to_pylist(), at):
                    found = list(elements(xml or ""))
                    ids += [number] * len(found)
                    rows += found
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_column).take(pa.array(ids, pa.int64())),
                     *(pa.array([row.get(name) for row in rows], kinds[kind]) for name, kind in COLUMNS.items())],
                    [id_column, *COLUMNS])

    kind = files.schema[id_column].dataType.simpleString()
    return files.select(id_column, text_column).mapInArrow(
        run, ", ".join([f"{id_column} {kind}", *(f"{name} {kind}" for name, kind in COLUMNS.items())]))
