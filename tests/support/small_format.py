"""A minimal record format with four synthetic records and their expected delivery, derived by hand."""

from itertools import accumulate

from ordermill.config.layout import Field, Layout, Segment
from ordermill.config.lookups import Carrier, CarrierRegistry, CodeTables
from ordermill.config.mapping import (
    TARGET_TAG_FIELD,
    Candidate,
    FieldMapping,
    FieldRule,
)
from ordermill.config.options import ConversionRules

SOURCE_LINES = [
    "A2100211111111111111111Mustermann        61202001000100030",
    "A2170222222222222222361+Probe            61000000   250 11",
    "A7100933333333333333710000040",
    "A2100244444444444444117Öz                61202001000000591",
]
DELIVERY_LINES = [
    "VOSZRP 1234567899999999040124Kasse Nord     DBP Rente      ZA11.21   1       001",
    "00020240104000001000000010000084   2100219690000M55001 111Musterma61202201000100030Ÿ",
    "00020240104000002000000035000084   2170219690000A55002 110+Probe  61000000000250011Ÿ",
    "00020240104000003000000035400065   7100219690000A00003 710000040Ÿ",
    "00020240104000004000000035450084   2100219690000Ö55004 110Öz      61202207000000591Ÿ",
    "NCSZ 00000004 0000000400000000         3545                                  001",
]


def build_small_rules() -> ConversionRules:
    def make_segment(tag: str, **widths: int) -> Segment:
        starts = accumulate(widths.values(), initial=0)
        return Segment(
            tag,
            tag,
            tuple(
                Field(tag, name, start, widths[name])
                for name, start in zip(widths, starts)
            ),
        )

    def make_rule(
        target_field: str, width: int, kind: str, *candidate_names: str
    ) -> FieldRule:
        candidates = (
            Candidate(None, name) if name[0] in "#n" else Candidate(*name.split("."))
            for name in candidate_names
        )
        return FieldRule(
            *target_field.split("."), width, kind == "zero", tuple(candidates)
        )

    segments = (
        make_segment("FT", ind=1, voat=2, panr=3, prnr=14),
        make_segment("11", satzart=2, anrede=1, zuname=18),
        make_segment("36B", satzart=2, folge=1, zuname=18),
        make_segment("61", satzart=2, zlbe=6, zlbt=7, zlzr=1, zlte=1),
        make_segment("71", satzart=2, zlbt=7),
    )
    field_rules = (
        make_rule("FT.laengeSL", 3, "zero", "#laenge"),
        make_rule("FT.auftragsdatumDT", 8, "zero", "#auftragsdatum"),
        make_rule("FT.laufendeNummerZL", 6, "zero", "#laufendeNr"),
        make_rule("FT.beitragssummeBTSU", 11, "zero", "#beitragssumme"),
        make_rule("FT.gesamtlaengeSL", 4, "zero", "#gesamtlaenge"),
        make_rule("FT.reserve", 3, "text", "#reserve"),
        make_rule("FT.voat", 2, "zero", "FT.voat"),
        make_rule("FT.panr", 3, "zero", "FT.panr"),
        make_rule("FT.prnr", 14, "text", "FT.prnr"),
        make_rule("FT.merkmal", 1, "text", "n.a."),
        *(
            make_rule(f"{tag}.{TARGET_TAG_FIELD}", 2, "text")
            for tag in ("71", "61", "11")
        ),
        make_rule("71.zlbt", 7, "zero", "71.zlbt"),
        make_rule("11.anredeschluesselANREDSC", 1, "zero", "11.anrede", "#reserve"),
        make_rule(
            "11.zunameZUNAME", 8, "text", "11.zuname", "36B.zuname", "36E.zuname"
        ),
        make_rule("61.zahlbeginnZLBE", 6, "zero", "61.zlbe"),
        make_rule("61.zahlbetragZLBT", 7, "zero", "61.zlbt"),
        make_rule("61.zahlzeitraumZLZR", 1, "zero", "61.zlzr"),
        make_rule("61.zahlterminZLTE", 1, "zero", "61.zlte"),
    )
    carriers = (
        Carrier(1, ("002", "702"), "12345678", "Kasse Nord"),
        Carrier(2, ("009",)),
        Carrier(3, ("970", "971")),
    )
    codes = CodeTables({"11.anredeschluesselANREDSC": ("0", "1", "2")})
    return ConversionRules(
        Layout(segments), FieldMapping(field_rules), CarrierRegistry(carriers), codes
    )


SMALL_RULES = build_small_rules()
