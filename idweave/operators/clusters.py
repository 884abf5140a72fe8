"""What identity clusters consist of: the people inside merged ones, the sources that hold them together, their growth.

Components are found by :func:`idweave.operators.graph.connected_roots`.  Where
many variants of a graph are needed (without each source, after each day), all
are labelled in one run: a vertex counts as a different one in each variant, and
only components that differ between variants are copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.operators.graph import CERTAIN, connected_roots, name_components, number_vertices, with_numbers
from idweave.session import cut_lineage, materialize

UNKNOWN_VENDOR = 0


def _within(variant: str, vertex: str) -> Column:
    """The name of ``vertex`` in one variant of the graph; the text after the first bar is the vertex."""
    return F.concat(F.col(variant).cast("string"), F.lit("|"), F.col(vertex))


def _attach(links: DataFrame, vertices: DataFrame, *columns: str) -> DataFrame:
    """``links(u, v)`` with ``columns`` of both ends, named ``u_<column>`` and ``v_<column>``."""
    for end in ("u", "v"):
        links = links.join(vertices.select(F.col("vertex").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
    return links


def split_groups(edges: DataFrame, keys: DataFrame, max_size: int = 100) -> DataFrame:
    """``(vertex, person, size, min_p8)``: the groups left when weak links are given up.

    Each vertex gets its group at the lowest limit ``min_p8`` at which links
    with ``p8 >= min_p8`` make a group of at most ``max_size``, or at 255 if
    none does.  ``person`` is the group's vertex with the greatest key of
    ``keys(vertex, key_hex)``.

    The limits are searched by halving, for all groups at once.  Members of a
    group agree on every limit up to the one that separates them, so a strong
    enough link to a vertex that went on to higher limits tells that the group
    is too large, without looking further.
    """
    ids = number_vertices(edges.select(F.explode(F.array("src", "dst")).alias("vertex")))
    numbered = with_numbers(edges.where(F.col("src") != F.col("dst")).select("src", "dst", "p8"), ids, "src", "dst")
    ends = F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    links = cut_lineage(numbered.groupBy(*ends).agg(F.max("p8").alias("p8")))
    # Groups change only beyond a p8 that occurs, so at most 255 limits matter.
    stated = links.where("p8 between 1 and 254").select("p8").distinct().collect()
    limits = sorted({1, CERTAIN, *(r.p8 + 1 for r in stated)})

    def limit(place: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, limits)), place + 1)

    searching = {"open": F.count_if(F.col("low") < F.col("high"))}
    vertices, found = materialize(ids.select(F.col("id").alias("vertex"), F.lit(0).alias("low"), F.lit(len(limits) - 1).alias("high")), **searching)
    middle = F.lit(0)  # most groups are small as they are
    while found["open"]:
        tried = vertices.withColumn("tried", F.when(F.col("low") < F.col("high"), middle))
        lower = F.when(F.col("u_low") <= F.col("v_low"), F.col("u_tried")).otherwise(F.col("v_tried"))
        strong = cut_lineage(_attach(links, tried, "low", "tried").where(F.col("p8") >= limit(lower)).select("u", "v", "u_low", "v_low"))
        roots = connected_roots(strong.where("u_low = v_low").select("u", "v"))
        beyond = strong.where("u_low != v_low").select(F.when(F.col("u_low") < F.col("v_low"), F.col("u")).otherwise(F.col("v")).alias("vertex"))
        groups = tried.where("tried is not null").join(roots, "vertex", "left").join(
            beyond.distinct().withColumn("beyond", F.lit(True)), "vertex", "left").withColumn("root", F.coalesce("root", "vertex"))
        large = groups.groupBy("root").agg(((F.count(F.lit(1)) > max_size) | F.coalesce(F.bool_or("beyond"), F.lit(False))).alias("large"))
        judged = groups.join(large, "root").select(
            "vertex", F.when(F.col("large"), F.col("tried") + 1).otherwise(F.col("low")).alias("low"),
            F.when(F.col("large"), F.col("high")).otherwise(F.col("tried")).alias("high"))
        vertices, found = materialize(vertices.where("low = high").unionByName(judged), **searching)
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")

    kept = _attach(links, vertices, "low").where((F.col("u_low") == F.col("v_low")) & (F.col("p8") >= limit(F.col("u_low"))))
    roots = connected_roots(kept.select("u", "v"))
    members = vertices.join(roots, "vertex", "left").select(F.col("vertex").alias("id"), "low", F.coalesce("root", "vertex").alias("component"))
    members = cut_lineage(members.join(ids, "id").select("vertex", "low", "component"))
    # All members of a group have the same limit.
    named = name_components(members, keys).select("vertex", F.col("cluster").alias("person"), "size")
    return named.join(members.select("vertex", "low"), "vertex").select("vertex", "person", "size", limit(F.col("low")).alias("min_p8"))


def source_dependence(adds: DataFrame) -> DataFrame:
    """Per vendor of ``adds(src, dst, vendor)``: ``links``, the ``sole`` ones among them, and ``lost_pairs``.

    A link is an unordered pair; it is sole when no other vendor states it.
    ``lost_pairs`` counts the pairs of vertices that are connected, but no
    longer without the vendor's sole links.  A null vendor is unknown (0).

    Links of several vendors are never taken away, so what they connect counts
    as one node.  Each component is copied once per vendor with sole links in it.
    """
    ends = F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    stated = adds.where(F.col("src") != F.col("dst")).groupBy(*ends).agg(
        F.collect_set(F.coalesce("vendor", F.lit(UNKNOWN_VENDOR))).alias("vendors"))
    stated = cut_lineage(stated)
    alone = F.size("vendors") == 1
    counts = stated.select(F.explode("vendors").alias("vendor"), alone.alias("alone")).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("links"), F.count_if("alone").alias("sole"))

    shared = connected_roots(stated.where(~alone).select("u", "v"))
    vertices = stated.select(F.explode(F.array("u", "v")).alias("vertex")).distinct().join(shared, "vertex", "left").select(
        "vertex", F.coalesce("root", "vertex").alias("node"))
    vertices = cut_lineage(vertices)
    bonds = _attach(stated.where(alone).select("u", "v", F.col("vendors")[0].alias("vendor")), vertices, "node").where("u_node != v_node")
    # A vendor's links go together, so as few as connect the same nodes stand for them.
    stars = connected_roots(bonds.select(_within("vendor", "u_node").alias("u"), _within("vendor", "v_node").alias("v"))).where("vertex != root")
    near, far = F.split("vertex", "\\|", 2), F.split("root", "\\|", 2)
    bonds = cut_lineage(stars.select(near[1].alias("u"), far[1].alias("v"), near[0].cast("int").alias("vendor")))

    whole = connected_roots(bonds.select("u", "v")).select(F.col("vertex").alias("node"), F.col("root").alias("component"))
    members = cut_lineage(whole.join(vertices.groupBy("node").agg(F.count(F.lit(1)).alias("size")), "node"))
    bonds = bonds.join(members.select(F.col("node").alias("u"), "component"), "u")
    without = cut_lineage(bonds.select("component", F.col("vendor").alias("without")).distinct())
    rest = bonds.join(without, "component").where(F.col("vendor") != F.col("without"))
    pieces = connected_roots(rest.select(_within("without", "u").alias("u"), _within("without", "v").alias("v")))
    copies = members.join(without, "component").withColumn("vertex", _within("without", "node")).join(pieces, "vertex", "left")
    sizes = copies.groupBy("without", "component", F.coalesce("root", "vertex").alias("piece")).agg(F.sum("size").alias("n"))
    lost = sizes.groupBy("without", "component").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("kept")).groupBy(
        F.col("without").alias("vendor")).agg(F.sum(F.expr("(all * all - kept) div 2")).alias("lost_pairs"))
    return counts.join(lost, "vendor", "left").select("vendor", "links", "sole", F.coalesce("lost_pairs", F.lit(0)).cast("bigint").alias("lost_pairs"))


def growth(seen: DataFrame, max_edges: int = 99) -> DataFrame:
    """The graph after each day: ``day, messages, hubs, people, vertices, edges``.

    ``seen(day, u, v, messages)`` counts the messages of a day that link ``u``
    and ``v``; rows without a link only make their day occur.  A vertex is a hub
    from the day on which it has more than ``max_edges`` distinct neighbours,
    and leaves the graph then with all its links.

    A component is counted again only on days that add or remove one of its
    links; the changes are then summed up over the days.
    """
    days = seen.groupBy("day").agg(F.coalesce(F.sum(F.when(F.col("u").isNotNull(), F.col("messages"))), F.lit(0)).alias("messages"))
    links = cut_lineage(seen.where(F.col("u") != F.col("v")).groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).agg(
        F.min("day").alias("since")))
    gained = links.select(F.explode(F.array("u", "v")).alias("vertex"), "since").groupBy("vertex", "since").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("vertex").orderBy("since"))
    hubs = cut_lineage(gained.withColumn("degree", so_far).where(F.col("degree") > max_edges).groupBy("vertex").agg(F.min("since").alias("until")))

    for end in ("u", "v"):
        links = links.join(hubs.select(F.col("vertex").alias(end), F.col("until").alias(f"{end}_until")), end, "left")
    links = links.select("u", "v", "since", F.least("u_until", "v_until").alias("until")).where("until is null or until > since")
    links = cut_lineage(links)
    groups = cut_lineage(connected_roots(links.select("u", "v")).withColumnRenamed("root", "component"))
    links = links.join(groups.withColumnRenamed("vertex", "u"), "u")
    touched = cut_lineage(links.select("component", F.explode(F.array("since", "until")).alias("day")).where("day is not null").distinct())
    present = links.join(touched, "component").where("since <= day and (until is null or until > day)")
    roots = connected_roots(present.select(_within("day", "u").alias("u"), _within("day", "v").alias("v")))
    people = roots.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    name = F.split("root", "\\|", 2)
    people = people.select(name[0].cast("date").alias("day"), name[1].alias("vertex"), "size").join(groups, "vertex")
    counts = {"people": F.count(F.lit(1)), "vertices": F.sum("size"), "edges": F.sum(F.col("size") * (F.col("size") - 1))}
    states = touched.join(people.groupBy("component", "day").agg(*[c.alias(n) for n, c in counts.items()]), ["component", "day"], "left")
    order = Window.partitionBy("component").orderBy("day")
    now = {n: F.coalesce(n, F.lit(0)) for n in counts}
    changes = states.select("day", *[(c - F.coalesce(F.lag(c).over(order), F.lit(0))).alias(n) for n, c in now.items()])
    changes = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in counts])

    new_hubs = hubs.groupBy(F.col("until").alias("day")).agg(F.count(F.lit(1)).alias("hubs"))
    daily = days.join(new_hubs, "day", "left").join(changes, "day", "left")
    # One row per day of the log, so a single task can add them up.
    return daily.select("day", *[F.coalesce(F.sum(c).over(Window.orderBy("day")), F.lit(0)).cast("bigint").alias(c) for c in ("messages", "hubs", *counts)])
