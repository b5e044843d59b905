"""Pipelines fed from raw files (CSV, Latin-1 CSV, TSV, JSON trees, JSON lines) give the same
results as fed from the Parquet tables.  The files are exported from the small tables."""

import json
import os


from tessera.plans import flights, music, posts
from tessera.sources.tables import read_table


def _small(data_root):
    return os.path.join(data_root, "sf0.001")


def _same(a, b, drop=()):
    cols = [c for c in a.columns if c not in drop]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_flights_from_csv_files(spark, data_root, scratch):
    tables = _small(data_root)
    raw = {n: read_table(spark, tables, n) for n in ("flight_records", "aircraft_registry", "airports", "airlines")}
    for name, df in raw.items():
        writer = df.write.option("header", True).option("escape", '"')
        if name == "airports":
            writer = writer.option("encoding", "ISO-8859-1")
        writer.csv(f"{scratch}/{name}")
    files = flights.read_flight_files(spark, f"{scratch}/flight_records", f"{scratch}/aircraft_registry",
                                      f"{scratch}/airports", f"{scratch}/airlines")
    from_files = flights.flights_star(*[files[n] for n in raw])
    from_tables = flights.flights_star(*raw.values())
    assert _same(from_files["flights"], from_tables["flights"], drop=("flight_id",))
    for name in ("aircraft", "airlines", "date", "time"):
        assert _same(from_files[name], from_tables[name])
    assert from_files["airports"].count() == from_tables["airports"].count()


def test_music_from_json_trees(spark, data_root, scratch):
    tables = _small(data_root)
    log = read_table(spark, tables, "play_log")
    catalog = read_table(spark, tables, "song_catalog")
    for df, root in ((log, f"{scratch}/logs"), (catalog, f"{scratch}/songs")):
        for row in df.toPandas().to_dict("records"):
            path = os.path.join(root, row.pop("file_path"))
            os.makedirs(os.path.dirname(path), exist_ok=True)
            clean = {k: (None if isinstance(v, float) and v != v else v) for k, v in row.items()}
            with open(path, "a") as fh:
                fh.write(json.dumps(clean) + "\n")
    log_f, catalog_f = music.read_music_files(spark, f"{scratch}/songs", f"{scratch}/logs")
    assert _same(log_f, log) and _same(catalog_f, catalog)
    a = music.music_star(log_f, catalog_f, "warehouse")
    b = music.music_star(log, catalog, "warehouse")
    assert _same(a["songplays"], b["songplays"], drop=("songplay_id",))
    for name in ("users", "songs", "artists", "time"):
        assert _same(a[name], b[name])


def test_posts_from_csv_tsv_and_json_lines(spark, data_root, scratch):
    tables = _small(data_root)
    archive = read_table(spark, tables, "post_archive")
    predictions = read_table(spark, tables, "image_predictions")
    engagement = read_table(spark, tables, "post_engagement")
    def frame(df):  # keep 18-digit nullable ids integral in the exported text
        pdf = df.toPandas()
        for field in df.schema.fields:
            if field.dataType.typeName() == "long":
                pdf[field.name] = pdf[field.name].astype("Int64")
        return pdf

    frame(archive).to_csv(f"{scratch}/archive.csv", index=False)
    frame(predictions).to_csv(f"{scratch}/predictions.tsv", sep="\t", index=False)
    frame(engagement).to_json(f"{scratch}/engagement.json", orient="records", lines=True)
    files = posts.read_post_files(spark, f"{scratch}/archive.csv", f"{scratch}/predictions.tsv",
                                  f"{scratch}/engagement.json")
    assert _same(posts.posts_master(*files), posts.posts_master(archive, predictions, engagement))
