"""Published element properties, used by default when a job is not given its own table."""

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.schemas import TABLE_SCHEMAS
from crystal_screen.storage import create_local_df

# Atomic number, symbol, standard atomic weight, Pauling electronegativity ("-" if there is none)
# and covalent radius in angstroms (Cordero et al., Dalton Transactions 2008, 2832).
_ELEMENTS = """\
1   H   1.008   2.20  0.31
2   He  4.0026  -     0.28
3   Li  6.94    0.98  1.28
4   Be  9.0122  1.57  0.96
5   B   10.81   2.04  0.84
6   C   12.011  2.55  0.76
7   N   14.007  3.04  0.71
8   O   15.999  3.44  0.66
9   F   18.998  3.98  0.57
10  Ne  20.180  -     0.58
11  Na  22.990  0.93  1.66
12  Mg  24.305  1.31  1.41
13  Al  26.982  1.61  1.21
14  Si  28.085  1.90  1.11
15  P   30.974  2.19  1.07
16  S   32.06   2.58  1.05
17  Cl  35.45   3.16  1.02
18  Ar  39.948  -     1.06
19  K   39.098  0.82  2.03
20  Ca  40.078  1.00  1.76
21  Sc  44.956  1.36  1.70
22  Ti  47.867  1.54  1.60
23  V   50.942  1.63  1.53
24  Cr  51.996  1.66  1.39
25  Mn  54.938  1.55  1.39
26  Fe  55.845  1.83  1.32
27  Co  58.933  1.88  1.26
28  Ni  58.693  1.91  1.24
29  Cu  63.546  1.90  1.32
30  Zn  65.38   1.65  1.22
31  Ga  69.723  1.81  1.22
32  Ge  72.630  2.01  1.20
33  As  74.922  2.18  1.19
34  Se  78.971  2.55  1.20
35  Br  79.904  2.96  1.20
36  Kr  83.798  3.00  1.16
37  Rb  85.468  0.82  2.20
38  Sr  87.62   0.95  1.95
39  Y   88.906  1.22  1.90
40  Zr  91.224  1.33  1.75
41  Nb  92.906  1.6   1.64
42  Mo  95.95   2.16  1.54
43  Tc  98      1.9   1.47
44  Ru  101.07  2.2   1.46
45  Rh  102.91  2.28  1.42
46  Pd  106.42  2.20  1.39
47  Ag  107.87  1.93  1.45
48  Cd  112.41  1.69  1.44
49  In  114.82  1.78  1.42
50  Sn  118.71  1.96  1.39
51  Sb  121.76  2.05  1.39
52  Te  127.60  2.1   1.38
53  I   126.90  2.66  1.39
54  Xe  131.29  2.60  1.40
55  Cs  132.91  0.79  2.44
56  Ba  137.33  0.89  2.15
57  La  138.91  1.10  2.07
58  Ce  140.12  1.12  2.04
59  Pr  140.91  1.13  2.03
60  Nd  144.24  1.14  2.01
61  Pm  145     1.13  1.99
62  Sm  150.36  1.17  1.98
63  Eu  151.96  1.2   1.98
64  Gd  157.25  1.20  1.96
65  Tb  158.93  1.1   1.94
66  Dy  162.50  1.22  1.92
67  Ho  164.93  1.23  1.92
68  Er  167.26  1.24  1.89
69  Tm  168.93  1.25  1.90
70  Yb  173.05  1.1   1.87
71  Lu  174.97  1.27  1.87
72  Hf  178.49  1.3   1.75
73  Ta  180.95  1.5   1.70
74  W   183.84  2.36  1.62
75  Re  186.21  1.9   1.51
76  Os  190.23  2.2   1.44
77  Ir  192.22  2.20  1.41
78  Pt  195.08  2.28  1.36
79  Au  196.97  2.54  1.36
80  Hg  200.59  2.00  1.32
81  Tl  204.38  1.62  1.45
82  Pb  207.2   2.33  1.46
83  Bi  208.98  2.02  1.48
84  Po  209     2.0   1.40
85  At  210     2.2   1.50
86  Rn  222     2.2   1.50
87  Fr  223     0.7   2.60
88  Ra  226     0.9   2.21
89  Ac  227     1.1   2.15
90  Th  232.04  1.3   2.06
91  Pa  231.04  1.5   2.00
92  U   238.03  1.38  1.96
93  Np  237     1.36  1.90
94  Pu  244     1.28  1.87
95  Am  243     1.3   1.80
96  Cm  247     1.3   1.69
"""


def periodic_table(spark: SparkSession) -> DataFrame:
    """Return the elements from hydrogen to curium with the ``element_properties`` schema."""
    rows = [
        {
            "element": symbol,
            "atomic_number": int(atomic_number),
            "mass": float(mass),
            "electronegativity": (
                None if electronegativity == "-" else float(electronegativity)
            ),
            "radius": float(radius),
        }
        for atomic_number, symbol, mass, electronegativity, radius in map(
            str.split, _ELEMENTS.splitlines()
        )
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["element_properties"])
