"""Validate raw tables and publish clean tables, quarantine tables and rule results."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from closebook.operators.layout import create_literal_df
from closebook.operators.rules import (
    PASS_CONDITION,
    PassCounter,
    summarize_rule_results,
)
from closebook.plans import conform
from closebook.plans.batches import tag_as_base_load
from closebook.plans.conform import Tables
from closebook.plans.entities import Entity
from closebook.run import Run
from closebook.session import map_concurrently
from closebook.sources.scratch import materialize
from closebook.sources.table import replace_routed
from closebook.sources.warehouse import Warehouse


def conform_entities(
    warehouse: Warehouse, raw_tables: Tables, run: Run, *, quarantine: bool = True
) -> DataFrame:
    """Publish the clean tables, log the rule results, and return a validation summary per entity."""
    counts_df = materialize(
        publish_clean_tables(warehouse, raw_tables, run, quarantine=quarantine)
    )
    log_base_results(warehouse, counts_df, raw_tables, run)
    return conform.summary(raw_tables, counts_df)


def publish_clean_tables(
    warehouse: Warehouse, raw_tables: Tables, run: Run, *, quarantine: bool = True
) -> DataFrame:
    """Overwrite each entity's clean and quarantine tables in one pass, and return the validation result counts.

    Foreign keys are checked against the stored clean rows of parent entities, which are conformed first, so
    quarantining a policy cascades to its claims. With ``quarantine`` disabled, failing rows stay in the clean
    table, marked by ``dq_status``; the validation results are the same.
    """
    counters = {entity: PassCounter(entity.rules) for entity in raw_tables}

    def publish_entity(entity: Entity) -> DataFrame:
        """Validate and write the entity's rows, and return those not counted during the write."""
        counter = counters[entity]
        evaluated_df = run.stamp(
            tag_as_base_load(
                conform.judge(
                    entity, raw_tables[entity], read_parent_tables(warehouse, entity)
                )
            )
        )
        routes = {
            "PASS": warehouse.clean(entity.extract),
            "FAIL": warehouse.quarantine(entity.extract),
        }
        clean_df, quarantined_df = replace_routed(
            counter.watch(evaluated_df), "dq_status" if quarantine else "'PASS'", routes
        )
        return (
            quarantined_df
            if quarantine and counter.covers_all
            else counter.uncounted(clean_df).unionByName(quarantined_df)
        )

    uncounted_groups = map_concurrently(
        warehouse.spark,
        _group_by_dependency(raw_tables),
        lambda group: {entity: publish_entity(entity) for entity in group},
    )
    scanned_counts = conform.count_validation_results(
        {entity: df for group in uncounted_groups for entity, df in group.items()}
    )
    observed_counts = [
        {"entity": entity.name, **row}
        for entity, counter in counters.items()
        for row in counter.tallies()
    ]
    return scanned_counts.unionByName(
        create_literal_df(warehouse.spark, observed_counts, dict(scanned_counts.dtypes))
    )


def read_parent_tables(warehouse: Warehouse, entity: Entity) -> conform.Parents:
    """Read the published valid parent rows used for an entity's foreign key checks."""
    return {
        rule.parent: warehouse.table(f"clean.{rule.parent}", rule.parent_key)
        .read()
        .filter(PASS_CONDITION)
        for rule in entity.rules
        if rule.parent
    }


def _group_by_dependency(entities: Collection[Entity]) -> list[Sequence[Entity]]:
    """Put entities linked by foreign keys in one group, parents first, and each other entity in its own group."""
    entities_by_name = {entity.name: entity for entity in entities}
    sorted_names = TopologicalSorter(
        {entity.name: entity.parents for entity in entities if entity.parents}
    ).static_order()
    linked_entities = [
        entities_by_name[name] for name in sorted_names if name in entities_by_name
    ]
    return [
        linked_entities,
        *([entity] for entity in entities if entity not in linked_entities),
    ]


def log_base_results(
    warehouse: Warehouse, counts_df: DataFrame, entities: Collection[Entity], run: Run
) -> DataFrame:
    """Append one row per entity and rule to the quality log, and return those rows."""
    results = summarize_rule_results(
        counts_df, {entity.name: entity.rules for entity in entities}
    )
    return warehouse.quality_log.put(run.stamp(tag_as_base_load(results)), [run.id])
