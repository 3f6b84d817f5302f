"""Purchase-order and brand-evaluation jobs: rejected-brand alerts, pending
deliveries, evaluation status history and supplier delays.

Order items are pre-aggregated per (equipment, brand) before they meet the
evaluation events, so a few very busy equipments never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.dates import seconds_between, ts
from careflow.functions.lists import ordered_join
from careflow.functions.ordering import day_bucket, earliest_after, latest_before

AS_OF = "2025-10-01 00:00:00"
REJECTED = 2
ALERT_TITLE = "Alerta: MARCA REPROVADA!"


def distinct_events(events: DataFrame) -> DataFrame:
    """Brand evaluation events with repeated deliveries collapsed (same event number = same row)."""
    return events.dropDuplicates(["nr_seq_evento"])


def pending_by_pair(items: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per (equipment, brand): open items due on a day after ``as_of``'s day, with their order list."""
    next_midnight = F.date_add(F.to_date(ts(as_of)), 1).cast("timestamp_ntz")
    return (items.where(F.col("dt_baixa").isNull() & (F.col("dt_prevista_entrega") >= next_midnight))
            .groupBy("cd_equipamento", "nr_seq_marca")
            .agg(F.count(F.lit(1)).alias("qt_itens"),
                 F.concat(ordered_join([F.col("nr_pedido")], F.col("nr_pedido").cast("string"), "; ", descending=True),
                          F.lit(" ")).alias("ds_pedidos"),
                 F.max("ds_marca").alias("ds_marca"), F.max("ds_equipamento").alias("ds_equipamento")))


def rejections(events: DataFrame) -> DataFrame:
    """The distinct events that reject a brand."""
    # Repeated deliveries are identical rows, so filtering first is the same and reaches the scan.
    return distinct_events(events.where(F.col("nr_seq_status_aval") == REJECTED))


def rejected_brand_alert(events: DataFrame, items: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One alert per rejection event whose brand still has items pending delivery."""
    return alerts_of(rejections(events), pending_by_pair(items, as_of))


def alerts_of(rejected: DataFrame, pending: DataFrame) -> DataFrame:
    """The alert of each distinct rejection event that has ``pending`` orders (``pending_by_pair``)."""
    return (rejected.join(pending.withColumnRenamed("nr_seq_marca", "nr_sequencia"), ["cd_equipamento", "nr_sequencia"])
            .select("nr_seq_evento", "nr_sequencia", "cd_equipamento", "cd_referencia", "ds_marca",
                    "ds_equipamento", "qt_itens", "ds_pedidos"))


def alert_outbox(alerts: DataFrame) -> DataFrame:
    """E-mail outbox rows for alerts, keyed by event so a rerun rewrites the same rows."""
    body = F.concat_ws("\r\n",
                       F.concat(F.lit("Marca: "), F.coalesce("ds_marca", F.lit(""))),
                       F.concat(F.lit("Referência: "), F.coalesce("cd_referencia", F.lit(""))),
                       F.concat(F.lit("Equipamento: "), F.coalesce("ds_equipamento", F.lit(""))),
                       F.concat(F.lit("Pedidos: "), F.col("ds_pedidos")))
    return alerts.select(F.sha2(F.concat(F.lit("alerta-marca:"), F.col("nr_seq_evento").cast("string")), 256)
                         .alias("id_envio"), "nr_seq_evento", F.lit(ALERT_TITLE).alias("ds_titulo"),
                         body.alias("ds_mensagem"), F.lit(None).cast("timestamp_ntz").alias("dt_envio"))


def brand_status_history(events: DataFrame) -> DataFrame:
    """Validity interval of every evaluation status per (brand, equipment).

    The next event of a pair is an earliest-later lookup split by day, so a
    pair with a very long history is not one task.
    """
    ev = distinct_events(events.where(F.col("nr_seq_status_aval").isNotNull()))
    keys = ["nr_sequencia", "cd_equipamento"]
    ev = earliest_after(ev, keys, day_bucket("dt_evento"), [F.col("dt_evento"), F.col("nr_seq_evento")],
                        {"dt_fim": F.col("dt_evento"), "_next": F.col("nr_seq_evento")})
    return ev.select("nr_sequencia", "cd_equipamento", "nr_seq_evento", "nr_seq_status_aval",
                     F.col("dt_evento").alias("dt_inicio"), "dt_fim",
                     F.when(F.col("_next").isNull(), "S").otherwise("N").alias("ie_atual"))


def merge_status_history(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge new evaluation events into an existing history table.

    Pairs the new events touch are rebuilt from their history rows (each row
    is one earlier event) plus the new events, which closes the open interval
    and adds the new ones; untouched pairs keep their rows as they are.
    """
    keys = ["nr_sequencia", "cd_equipamento"]
    touched = new_events.select(*keys).distinct()
    earlier = (history.join(touched, keys, "left_semi")
               .select(*keys, "nr_seq_evento", "nr_seq_status_aval", F.col("dt_inicio").alias("dt_evento")))
    fresh = new_events.select(*keys, "nr_seq_evento", "nr_seq_status_aval", "dt_evento")
    rebuilt = brand_status_history(earlier.unionByName(fresh))
    return history.join(touched, keys, "left_anti").unionByName(rebuilt.select(*history.columns))


def current_status(events: DataFrame) -> DataFrame:
    """Latest status per (brand, equipment): a max over (time, event) with no window."""
    ev = distinct_events(events.where(F.col("nr_seq_status_aval").isNotNull()))
    last = F.max(F.struct("dt_evento", "nr_seq_evento", "nr_seq_status_aval"))
    return (ev.groupBy("nr_sequencia", "cd_equipamento").agg(last.alias("_l"))
            .select("nr_sequencia", "cd_equipamento", F.col("_l.nr_seq_status_aval").alias("nr_seq_status_aval")))


def rejected_brand_exposure(events: DataFrame, items: DataFrame) -> DataFrame:
    """Open order items per (brand, equipment) whose current status is rejected."""
    rejected = (current_status(events).where(F.col("nr_seq_status_aval") == REJECTED)
                .select(F.col("nr_sequencia").alias("nr_seq_marca"), "cd_equipamento"))
    open_items = (items.where(F.col("dt_baixa").isNull())
                  .groupBy("nr_seq_marca", "cd_equipamento")
                  .agg(F.count(F.lit(1)).alias("qt_itens"), F.count_distinct("nr_pedido").alias("qt_pedidos")))
    return rejected.join(open_items, ["nr_seq_marca", "cd_equipamento"]).where(F.col("qt_itens") > 0)


ORDER = ["nr_pedido", "nr_seq_marca", "cd_equipamento", "dt_pedido"]
VALID_DAYS = 90  # how long an evaluation speaks against an order


def placed_orders(items: DataFrame) -> DataFrame:
    """Orders of a brand for an equipment, with their number of items; rows without a full order header are left out."""
    return items.dropna(subset=ORDER).groupBy(ORDER).agg(F.count(F.lit(1)).alias("qt_itens"))


def orders_of_rejected_brands(placed: DataFrame, events: DataFrame, days: int = VALID_DAYS) -> DataFrame:
    """Orders whose brand was rejected for their equipment when they were placed, by the last evaluation of the ``days`` before.

    Each order looks up the evaluation before it among both tables' rows in time order, so no pairs are formed.
    """
    judged = distinct_events(events.where(F.col("nr_seq_status_aval").isNotNull() & F.col("dt_evento").isNotNull()))
    evaluation = F.struct("nr_seq_evento", "dt_evento", "nr_seq_status_aval").alias("_aval")
    rows = (judged.select(F.col("nr_sequencia").alias("nr_seq_marca"), "cd_equipamento", evaluation, F.struct(F.col("dt_evento").alias("t"), F.lit(0).alias("k"), F.col("nr_seq_evento").alias("n")).alias("_em"))
            .unionByName(placed.select("*", F.struct(F.col("dt_pedido").alias("t"), F.lit(1).alias("k"), F.col("nr_pedido").alias("n")).alias("_em")), allowMissingColumns=True))
    found = latest_before(rows, ["nr_seq_marca", "cd_equipamento"], day_bucket("_em.t"), [F.col("_em")], F.col("_aval"), "_ultima")
    recent = F.col("_ultima.dt_evento") >= F.timestamp_add("DAY", F.lit(-days), F.col("dt_pedido"))
    return (found.where((F.col("_em.k") == 1) & (F.col("_ultima.nr_seq_status_aval") == REJECTED) & recent)
            .select(*ORDER, "_ultima.nr_seq_evento", "_ultima.dt_evento", "qt_itens"))


def pending_orders_by_brand(items: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Open items per (brand, equipment): counts, overdue items, next expected delivery."""
    cut = ts(as_of)
    due = F.col("dt_prevista_entrega")
    return (items.where(F.col("dt_baixa").isNull() & F.col("nr_seq_marca").isNotNull())
            .groupBy("nr_seq_marca", "cd_equipamento")
            .agg(F.count(F.lit(1)).alias("qt_itens"), F.count_distinct("nr_pedido").alias("qt_pedidos"),
                 F.count(F.when(due < cut, 1)).alias("qt_atrasados"),
                 F.min(F.when(due >= cut, due)).alias("proxima_entrega")))


def supplier_delivery_delay(items: DataFrame) -> DataFrame:
    """Days between expected delivery and order closure, per brand."""
    delay = seconds_between("dt_prevista_entrega", "dt_baixa") / 86400.0
    return (items.where(F.col("nr_seq_marca").isNotNull() & F.col("dt_baixa").isNotNull()
                        & F.col("dt_prevista_entrega").isNotNull())
            .groupBy("nr_seq_marca")
            .agg(F.count(F.lit(1)).alias("qt_itens"), F.avg(delay).alias("media_atraso_dias"),
                 F.count(F.when(delay > 0, 1)).alias("qt_atrasados")))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

REJECTED_BRAND_ALERT_SQL = """WITH e AS (SELECT DISTINCT * FROM mat_marca_aval WHERE nr_seq_status_aval = 2),
  p AS (SELECT * FROM oc_item WHERE dt_baixa IS NULL
          AND CAST(dt_prevista_entrega AS DATE) > DATE '2025-10-01')
  SELECT e.nr_seq_evento, e.nr_sequencia, e.cd_equipamento, e.cd_referencia, max(p.ds_marca) AS ds_marca,
    max(p.ds_equipamento) AS ds_equipamento, count(*) AS qt_itens,
    string_agg(CAST(p.nr_pedido AS VARCHAR), '; ' ORDER BY p.nr_pedido DESC) || ' ' AS ds_pedidos
  FROM e JOIN p ON p.cd_equipamento = e.cd_equipamento AND p.nr_seq_marca = e.nr_sequencia
  GROUP BY 1, 2, 3, 4"""

BRAND_STATUS_HISTORY_SQL = """WITH e AS (SELECT DISTINCT * FROM mat_marca_aval WHERE nr_seq_status_aval IS NOT NULL)
  SELECT nr_sequencia, cd_equipamento, nr_seq_evento, nr_seq_status_aval, dt_evento AS dt_inicio,
    lead(dt_evento) OVER w AS dt_fim, CASE WHEN lead(nr_seq_evento) OVER w IS NULL THEN 'S' ELSE 'N' END AS ie_atual
  FROM e WINDOW w AS (PARTITION BY nr_sequencia, cd_equipamento ORDER BY dt_evento, nr_seq_evento)"""

REJECTED_BRAND_EXPOSURE_SQL = f"""WITH h AS ({BRAND_STATUS_HISTORY_SQL})
  SELECT o.nr_seq_marca, o.cd_equipamento, count(*) AS qt_itens, count(DISTINCT o.nr_pedido) AS qt_pedidos
  FROM h JOIN oc_item o ON o.nr_seq_marca = h.nr_sequencia AND o.cd_equipamento = h.cd_equipamento
  WHERE h.ie_atual = 'S' AND h.nr_seq_status_aval = 2 AND o.dt_baixa IS NULL
  GROUP BY 1, 2"""

PENDING_ORDERS_BY_BRAND_SQL = """SELECT nr_seq_marca, cd_equipamento, count(*) AS qt_itens,
    count(DISTINCT nr_pedido) AS qt_pedidos,
    count(*) FILTER (WHERE dt_prevista_entrega < TIMESTAMP '2025-10-01 00:00:00') AS qt_atrasados,
    min(dt_prevista_entrega) FILTER (WHERE dt_prevista_entrega >= TIMESTAMP '2025-10-01 00:00:00') AS proxima_entrega
  FROM oc_item WHERE dt_baixa IS NULL AND nr_seq_marca IS NOT NULL GROUP BY 1, 2"""

SUPPLIER_DELIVERY_DELAY_SQL = """SELECT nr_seq_marca, count(*) AS qt_itens,
    avg(epoch_us(dt_baixa - dt_prevista_entrega) / 86400e6) AS media_atraso_dias,
    count(*) FILTER (WHERE dt_baixa > dt_prevista_entrega) AS qt_atrasados
  FROM oc_item WHERE nr_seq_marca IS NOT NULL AND dt_baixa IS NOT NULL AND dt_prevista_entrega IS NOT NULL
  GROUP BY 1"""

ORDERS_OF_REJECTED_BRANDS_SQL = """WITH o AS (SELECT nr_pedido, nr_seq_marca, cd_equipamento, dt_pedido, count(*) AS qt_itens FROM oc_item
    WHERE nr_pedido IS NOT NULL AND nr_seq_marca IS NOT NULL AND cd_equipamento IS NOT NULL AND dt_pedido IS NOT NULL GROUP BY ALL),
  l AS (SELECT o.*, arg_max(e, (e.dt_evento, e.nr_seq_evento)) AS e FROM o JOIN mat_marca_aval e
    ON e.nr_sequencia = o.nr_seq_marca AND e.cd_equipamento = o.cd_equipamento AND e.nr_seq_status_aval IS NOT NULL
      AND e.dt_evento <= o.dt_pedido AND e.dt_evento >= o.dt_pedido - INTERVAL 90 DAY GROUP BY ALL)
  SELECT nr_pedido, nr_seq_marca, cd_equipamento, dt_pedido, e.nr_seq_evento AS nr_seq_evento, e.dt_evento AS dt_evento, qt_itens
  FROM l WHERE e.nr_seq_status_aval = 2"""
