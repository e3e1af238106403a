"""Byte layouts of the three shared-memory pages the rigs capture.

Each line is ``offset name type``, in page order. Types: ``i`` int32, ``f``
float32, ``f[n]`` / ``i[n]`` one-dimensional arrays, ``f[r][c]`` two-dimensional
arrays stored row by row, ``wN`` N UTF-16 code units. A trailing ``-`` marks a
field the game leaves unfilled; it is decoded but left out of the payload.
All values are little-endian. The payload keeps the remaining fields in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

# Physics page, 800 bytes: 85 fields, 51 kept in the payload.
PHYSICS_LAYOUT = """
0 PacketID i
4 Gas f
8 Brake f
12 Fuel f
16 Gear i
20 RPM i
24 SteerAngle f
28 SpeedKmh f
32 Velocity f[3]
44 AccG f[3]
56 WheelSlip f[4]
72 WheelLoad f[4] -
88 WheelPressure f[4]
104 WheelAngularSpeed f[4]
120 TyreWear f[4] -
136 TyreDirtyLevel f[4] -
152 TyreCoreTemp f[4]
168 CamberRad f[4] -
184 SuspensionTravel f[4]
200 DRS f -
204 TC f
208 Heading f
212 Pitch f
216 Roll f
220 CGHeight f -
224 CarDamage f[5]
244 NumberOfTyresOut i -
248 PitLimiterOn i
252 ABS f
256 KERSCharge f -
260 KERSInput f -
264 AutoShifterOn i
268 RideHeight f[2] -
276 TurboBoost f
280 Ballast f -
284 AirDensity f -
288 AirTemp f
292 RoadTemp f
296 LocalAngularVel f[3]
308 FinalFF f
312 PerformanceMeter f -
316 EngineBrake i -
320 ERSRecoveryLevel i -
324 ERSPowerLevel i -
328 ERSHeatCharging i -
332 ERSIsCharging i -
336 KERSCurrentKJ f -
340 DRSAvailable i -
344 DRSEnabled i -
348 BrakeTemp f[4]
364 Clutch f
368 TyreTempI f[4] -
384 TyreTempM f[4] -
400 TyreTempO f[4] -
416 IsAIControlled i
420 TyreContactPoint f[4][3]
468 TyreContactNormal f[4][3]
516 TyreContactHeading f[4][3]
564 BrakeBias f
568 LocalVelocity f[3]
580 P2PActivation i -
584 P2PStatus i -
588 CurrentMaxRPM f -
592 Mz f[4] -
608 Fx f[4] -
624 Fy f[4] -
640 SlipRatio f[4]
656 SlipAngle f[4]
672 TCInAction i -
676 ABSInAction i -
680 SuspensionDamage f[4] -
696 TyreTemp f[4] -
712 WaterTemp f
716 BrakePressure f[4]
732 FrontBrakeCompound i
736 RearBrakeCompound i
740 PadLife f[4]
756 DiscLife f[4]
772 IgnitionOn i
776 StarterEngineOn i
780 IsEngineRunning i
784 KerbVibration f
788 SlipVibrations f
792 GVibrations f
796 ABSVibrations f
"""

# Graphics page, 1588 bytes: 87 fields, 86 kept in the payload.
GRAPHICS_LAYOUT = """
0 PacketID i
4 Status i
8 Session i
12 CurrentTime w15
42 LastTime w15
72 BestTime w15
102 Split w15
132 CompletedLaps i
136 Position i
140 ICurrentTime i
144 ILastTime i
148 IBestTime i
152 SessionTimeLeft f
156 DistanceTraveled f
160 IsInPit i
164 CurrentSectorIndex i
168 LastSectorTime i
172 NumberOfLaps i
176 TyreCompound w34
244 ReplayTimeMultiplier f -
248 NormalizedCarPosition f
252 ActiveCars i
256 CarCoordinates f[60][3]
976 CarID i[60]
1216 PlayerCarID i
1220 PenaltyTime f
1224 Flag i
1228 Penalty i
1232 IdealLineOn i
1236 IsInPitLane i
1240 SurfaceGrip f
1244 MandatoryPitDone i
1248 WindSpeed f
1252 WindDirection f
1256 IsSetupMenuVisible i
1260 MainDisplayIndex i
1264 SecondaryDisplayIndex i
1268 TC i
1272 TCCUT i
1276 EngineMap i
1280 ABS i
1284 FuelXLap f
1288 RainLights i
1292 FlashingLights i
1296 LightsStage i
1300 ExhaustTemperature f
1304 WiperLV i
1308 DriverStintTotalTimeLeft i
1312 DriverStintTimeLeft i
1316 RainTyres i
1320 SessionIndex i
1324 UsedFuel f
1328 DeltaLapTime w16
1360 IDeltaLapTime i
1364 EstimatedLapTime w16
1396 IEstimatedLapTime i
1400 IsDeltaPositive i
1404 ISplit i
1408 IsValidLap i
1412 FuelEstimatedLaps f
1416 TrackStatus w34
1484 MissingMandatoryPits i
1488 Clock f
1492 DirectionLightsLeft i
1496 DirectionLightsRight i
1500 GlobalYellow i
1504 GlobalYellow1 i
1508 GlobalYellow2 i
1512 GlobalYellow3 i
1516 GlobalWhite i
1520 GlobalGreen i
1524 GlobalChequered i
1528 GlobalRed i
1532 MfdTyreSet i
1536 MfdFuelToAdd f
1540 MfdTyrePressureLF f
1544 MfdTyrePressureRF f
1548 MfdTyrePressureLR f
1552 MfdTyrePressureRR f
1556 TrackGripStatus i
1560 RainIntensity i
1564 RainIntensityIn10Min i
1568 RainIntensityIn30Min i
1572 CurrentTyreSet i
1576 StrategyTyreSet i
1580 GapAhead i
1584 GapBehind i
"""

# Static page, 820 bytes: 45 fields, 25 kept in the payload.
STATIC_LAYOUT = """
0 SMVersion w15
30 ACVersion w15
60 NumberOfSessions i
64 NumCars i
68 CarModel w33
134 Track w33
200 PlayerName w33
266 PlayerSurname w33
332 PlayerNick w34
400 SectorCount i
404 MaxTorque f -
408 MaxPower f -
412 MaxRPM i
416 MaxFuel f
420 SuspensionMaxTravel f[4] -
436 TyreRadius f[4] -
452 MaxTurboBoost f -
456 Deprecated1 f -
460 Deprecated2 f -
464 PenaltiesEnabled i
468 AidFuelRate f
472 AidTireRate f
476 AidMechanicalDamage f
480 AllowTyreBlankets f
484 AidStability f
488 AidAutoclutch i
492 AidAutoBlip i
496 HasDRS i -
500 HasERS i -
504 HasKERS i -
508 KERSMaxJ f -
512 EngineBrakeSettingsCount i -
516 ERSPowerControllerCount i -
520 TrackSplineLength f -
524 TrackConfiguration w34 -
592 ErsMaxJ f -
596 IsTimedRace i -
600 HasExtraLap i -
604 CarSkin w34 -
672 ReversedGridPositions i -
676 PitWindowStart i
680 PitWindowEnd i
684 IsOnline i
688 DryTyresName w33
754 WetTyresName w33
"""

PAGE_SIZES = {"physics": 800, "graphics": 1588, "static": 820}

_TYPE = re.compile(r"^(?P<base>[ifw])(?P<dims>(\[\d+\])*)(?P<units>\d*)$")


@dataclass(frozen=True)
class Field:
    offset: int
    name: str
    base: str            # "i", "f" or "w"
    shape: tuple         # () scalar, (n,) array, (r, c) grid; (units,) for text
    kept: bool

    @property
    def family(self) -> str:
        """Which typed map of a decoded page holds this field."""
        if self.base == "w":
            return "texts"
        if not self.shape:
            return "ints" if self.base == "i" else "floats"
        if len(self.shape) == 1:
            return "int_arrays" if self.base == "i" else "float_arrays"
        return "float_grids"

    @property
    def nbytes(self) -> int:
        return int(np.prod(self.shape or (1,))) * (2 if self.base == "w" else 4)

    @property
    def numpy_format(self):
        code = {"i": "<i4", "f": "<f4", "w": "<u2"}[self.base]
        return (code, self.shape) if self.shape else code


def parse_layout(text: str) -> list[Field]:
    fields = []
    for line in text.strip().splitlines():
        parts = line.split()
        offset, name, kind = int(parts[0]), parts[1], parts[2]
        kept = not (len(parts) > 3 and parts[3] == "-")
        m = _TYPE.match(kind)
        if m.group("base") == "w":
            shape = (int(m.group("units")),)
        else:
            shape = tuple(int(d) for d in re.findall(r"\d+", m.group("dims") or ""))
        fields.append(Field(offset, name, m.group("base"), shape, kept))
    return fields


LAYOUTS: dict[str, list[Field]] = {
    "physics": parse_layout(PHYSICS_LAYOUT),
    "graphics": parse_layout(GRAPHICS_LAYOUT),
    "static": parse_layout(STATIC_LAYOUT),
}


def page_dtype(kind: str) -> np.dtype:
    """A NumPy record type that views one page of ``kind`` in place."""
    fields = LAYOUTS[kind]
    return np.dtype({
        "names": [f.name for f in fields],
        "formats": [f.numpy_format for f in fields],
        "offsets": [f.offset for f in fields],
        "itemsize": PAGE_SIZES[kind],
    })


def kept_fields(kind: str) -> list[Field]:
    return [f for f in LAYOUTS[kind] if f.kept]


def spark_type_ddl(field: Field) -> str:
    """Spark SQL type of a decoded field."""
    if field.base == "w":
        return "string"
    scalar = "int" if field.base == "i" else "float"
    ddl = scalar
    for _ in field.shape:
        ddl = f"array<{ddl}>"
    return ddl


def avro_type(field: Field):
    """Avro type of a payload field: arrays keep their nesting, lengths are not stored."""
    if field.base == "w":
        return "string"
    t = "int" if field.base == "i" else "float"
    for _ in field.shape:
        t = {"type": "array", "items": t}
    return t


def arrow_type(field: Field):
    """Arrow type of a decoded payload field."""
    import pyarrow as pa

    if field.base == "w":
        return pa.string()
    t = pa.int32() if field.base == "i" else pa.float32()
    for _ in field.shape:
        t = pa.list_(t)
    return t


def payload_arrow_struct(kind: str):
    """Arrow struct of a kind's payload fields, in payload order."""
    import pyarrow as pa

    return pa.struct([pa.field(f.name, arrow_type(f)) for f in kept_fields(kind)])


def payload_struct_ddl(kind: str) -> str:
    """Spark DDL of the same struct."""
    return "struct<" + ",".join(f"`{f.name}`:{spark_type_ddl(f)}" for f in kept_fields(kind)) + ">"
