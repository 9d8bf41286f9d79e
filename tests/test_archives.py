import os
import zipfile

from flightdeck.plans.archives import extract_to, ingest_archives, loaded_flights
from flightdeck.sources.archives import list_archives, read_landing

HEADER = ("Year,Quarter,Month,DayofMonth,DayOfWeek,FlightDate,UniqueCarrier,AirlineID,Carrier,TailNum,"
          "FlightNum,Origin,OriginCityName,OriginState,OriginStateFips,OriginStateName,OriginWac,Dest,"
          "DestCityName,DestState,DestStateFips,DestStateName,DestWac,CRSDepTime,DepTime,DepDelay,"
          "DepDelayMinutes,DepDel15,DepartureDelayGroups,DepTimeBlk,TaxiOut,WheelsOff,WheelsOn,TaxiIn,"
          "CRSArrTime,ArrTime,ArrDelay,ArrDelayMinutes,ArrDel15,Cancelled,CancellationCode,Diverted,"
          "CRSElapsedTime,Distance,")


def flight_line(origin, dest, city="Springfield, ZZ"):
    f = [""] * 45
    f[0], f[5], f[8], f[10], f[11], f[12], f[17] = "2008", "2008-03-04", '"C1"', "10", f'"{origin}"', f'"{city}"', f'"{dest}"'
    f[23], f[24], f[25], f[36] = '"0600"', '"0558"', "-2.00", "-5.00"
    return ",".join(f)


def make_zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)


def landing(folder):
    """Invented archives: good, two members plus a readme, Latin-1, not a zip, empty, a manifest."""
    os.makedirs(f"{folder}/2008")
    crlf = "\r\n".join([HEADER, flight_line("AAA", "BBB"), flight_line("BBB", "CCC")]) + "\r\n"
    make_zip(f"{folder}/2008/good.zip", {"m01.csv": crlf.encode()})
    make_zip(f"{folder}/2008/two.zip", {
        "a.csv": ("\n".join([HEADER, flight_line("CCC", "DDD"), ""]) + "\n").encode(),
        "b.csv": ("\r".join([HEADER, flight_line("DDD", "AAA", "Montréal")])).encode(),
        "readme.html": b"<html>not data</html>",
    })
    make_zip(f"{folder}/2008/latin.zip", {
        "l.csv": ("\n".join([HEADER, flight_line("EEE", "FFF", "Montréal")]) + "\n").encode("latin-1"),
    })
    with open(f"{folder}/2008/broken.zip", "wb") as f:
        f.write(b"<html>error page</html>")
    open(f"{folder}/2008/empty.zip", "wb").close()
    with open(f"{folder}/manifest.txt", "w") as f:
        f.write("good.zip\n")


def test_extract_and_report(spark, scratch):
    landing(f"{scratch}/landing")
    listing = read_landing(spark, f"{scratch}/landing")
    listed = sorted(r.path.rsplit("/", 1)[-1] for r in list_archives(listing).collect())
    assert listed == ["broken.zip", "good.zip", "latin.zip", "two.zip"]
    lines, report = extract_to(listing, f"{scratch}/out")
    by_member = {}
    for r in lines.collect():
        by_member.setdefault(r.member, []).append(r.line)
    assert sorted(by_member) == ["a.csv", "b.csv", "m01.csv"]
    assert by_member["a.csv"] == [HEADER, flight_line("CCC", "DDD"), ""]
    assert by_member["b.csv"][1] == flight_line("DDD", "AAA", "Montréal")
    rep = {r.archive.rsplit("/", 1)[-1]: r for r in report.collect()}
    assert (rep["good.zip"].status, rep["good.zip"].lines, rep["good.zip"].members) == ("OK", 3, 1)
    assert (rep["two.zip"].status, rep["two.zip"].lines, rep["two.zip"].members) == ("OK", 5, 2)
    assert (rep["latin.zip"].status, rep["latin.zip"].failed_members, rep["latin.zip"].lines) == (
        "ERROR", ["l.csv"], 0)
    assert (rep["broken.zip"].status, rep["broken.zip"].members) == ("ERROR", 0)
    assert rep["broken.zip"].message


def test_latin1_and_rerun_adds_nothing(spark, scratch):
    landing(f"{scratch}/landing")
    listing = read_landing(spark, f"{scratch}/landing")
    lines, report = extract_to(listing, f"{scratch}/latin", encoding="latin-1")
    assert {r.status for r in report.collect() if "latin" in r.archive} == {"OK"}
    target = f"{scratch}/warehouse"
    first = ingest_archives(listing, target)
    assert sorted((r.origin, r.dest) for r in first.collect()) == [
        ("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "DDD"), ("DDD", "AAA")]
    again = ingest_archives(listing, target)
    assert again.count() == 0
    assert loaded_flights(spark, target).count() == 4


def test_damaged_members_fail_alone_and_a_repaired_archive_loads(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    good = "\n".join([HEADER, flight_line("AAA", "BBB")]) + "\n"
    make_zip(f"{scratch}/landing/good.zip", {"g.csv": good.encode()})
    with zipfile.ZipFile(f"{scratch}/landing/mixed.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("same.csv", "first\n")
        z.writestr("same.csv", "second\n")
        z.writestr("bad.csv", "a line that is damaged below\n" * 200)
        damaged = z.getinfo("bad.csv").header_offset + 30 + len("bad.csv")
    with open(f"{scratch}/landing/mixed.zip", "r+b") as f:  # deliberately corrupted for the test
        f.seek(damaged)
        f.write(b"\xff" * 12)
    with open(f"{scratch}/landing/late.zip", "wb") as f:
        f.write(b"not an archive yet")
    listing = read_landing(spark, f"{scratch}/landing")
    lines, report = extract_to(listing, f"{scratch}/out")
    assert sorted(r.line for r in lines.collect() if r.member == "same.csv") == ["first", "second"]
    assert {r.line for r in lines.collect() if r.member == "g.csv"} == set(good.splitlines())
    assert {r.archive.rsplit("/")[-1]: (r.status, r.failed_members) for r in report.collect()} == {
        "good.zip": ("OK", []), "mixed.zip": ("ERROR", ["bad.csv"]), "late.zip": ("ERROR", [])}

    target = f"{scratch}/warehouse"
    assert ingest_archives(listing, target).count() == 1
    make_zip(f"{scratch}/landing/late.zip", {"l.csv": "\n".join([HEADER, flight_line("CCC", "DDD")]).encode() + b"\n"})
    listing = read_landing(spark, f"{scratch}/landing")
    assert [r.origin for r in ingest_archives(listing, target).collect()] == ["CCC"]
    assert ingest_archives(listing, target).count() == 0
