from shopfloor.jobs import clocks
from shopfloor.plans.clocks import repaired_times
from shopfloor.plans.period import PLANT_PERIOD
from shopfloor.sources.tables import SCHEMAS, read_table


def test_repaired_tables_hold_every_offset_and_no_fault(spark, odd, tmp_path):
    store = str(tmp_path)
    faults = clocks.repair_telemetry_clocks(spark, odd, store=store).collect()
    for name in clocks.TABLES:
        own = {x.offset: x for x in faults if x.table_name == name}
        raw = {x.offset: x for x in read_table(spark, odd, name).collect()}
        whole = spark.read.parquet(f"{store}/{name}.parquet")
        assert whole.columns == [f.name for f in SCHEMAS[name].fields]
        repaired, untimed = whole.collect(), spark.read.parquet(f"{store}/untimed/{name}.parquet").collect()
        assert sorted(x.offset for x in repaired + untimed) == sorted(raw)
        assert {x.offset for x in untimed} == {o for o, x in own.items() if x.repaired_timestamp is None}
        for x in repaired:
            wanted = own[x.offset].repaired_timestamp if x.offset in own else raw[x.offset].timestamp
            assert x == type(x)(**raw[x.offset].asDict() | {"timestamp": wanted})
        assert repaired_times(whole, PLANT_PERIOD.end).where("faulty").count() == 0
