"""Keys that let texts be grouped and joined as plain bytes, yet ignoring letter case and accents.

Comparing texts under a collation costs about a microsecond each time, and sorting compares every
row many times. Nearly all texts can be folded to plain letters once instead.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.util import CASE_ACCENT_INSENSITIVE, as_column, collated

# Plain texts are equal ignoring case and accents exactly if they are equal in lower case.
PLAIN = r"^[\t-\r -~]*\z"


def _is_plain(text: Column) -> Column:
    return text.rlike(PLAIN)


@cache
def _equivalents() -> tuple[str, str, dict[str, str]]:
    """The characters that one plain character or none stands for, those plain ones, and the longer equivalents."""
    single, longer = {}, {}
    for plain, ranges in PLAIN_EQUIVALENTS.items():
        for first, _, last in (r.partition("-") for r in ranges.split()):
            found = map(chr, range(int(first, 16), int(last or first, 16) + 1))
            (single if len(plain) < 2 else longer).update(dict.fromkeys(found, plain))
    # translate() drops the characters at the end, which have no counterpart.
    order = sorted(single, key=lambda c: single[c] == "")
    return "".join(order), "".join(single[c] for c in order), longer


def _folded(text: Column) -> Column:
    """The text with every character that has a plain equivalent replaced by it, in lower case.

    The table of characters is long and every plan that folds a text shows it, so it stands here once.
    """
    characters, plain, longer = _equivalents()
    pairs = F.create_map(*[F.lit(x) for pair in longer.items() for x in pair])
    spelled = F.array_join(F.transform(F.split(text, ""), lambda c: F.coalesce(F.try_element_at(pairs, c), c)), "")
    short = F.translate(text, "".join(longer), "") == text  # has none of the characters with longer equivalents
    return F.lower(F.translate(F.when(short, text).otherwise(spelled), characters, plain))


def comparison_keys(col: Column | str) -> list[Column]:
    """Two columns that both agree (NULL equals NULL) exactly where texts are equal ignoring case and accents.

    The first is the text folded to plain letters. Texts in other scripts can't be folded; they
    have none, and stand in the second, which is compared under the collation.
    """
    text = as_column(col)
    letters = F.when(_is_plain(text), F.lower(text)).otherwise(_folded(text))
    return [F.when(_is_plain(letters), letters), collated(F.when(~_is_plain(letters), text), CASE_ACCENT_INSENSITIVE)]


# Plain texts and the code points (hexadecimal) that equal them under the collation; those of "" are ignored.
PLAIN_EQUIVALENTS = {
    "": (
        "0-8 e-1f 7f-84 86-9f ad 300-362 483-489 591-5bd 5bf 5c1-5c2 5c4-5c5 5c7 600-605 610-61a 61c 640 64b-65f 670 "
        "6d6-6dd 6df-6e4 6e7-6e8 6ea-6ed 70f 711 730-74a 7eb-7f3 7fa 7fd 818-819 81c-82d 859-85b 890-891 897-89f "
        "8ca-903 93c 951-954 981-983 9bc 9fe a01-a03 a3c a70-a71 a81-a83 abc afa-aff b01-b03 b3c b55 b82 c00-c04 c3c "
        "c81-c83 cbc cf3 d00-d03 d81-d83 e47-e4e ec8-ece f18-f19 f35 f37 f39 f3e-f3f f7e-f7f f82-f83 f86-f87 fc6 "
        "1036-1038 135d-135f 17b4-17b5 17c6-17d1 17d3 17dd 180a-180f 1939-193b 1a74-1a7c 1a7f 1ab0-1abe 1ac1-1acb "
        "1b00-1b04 1b34 1b6b-1b73 1b80-1b82 1be6 1c37 1cd0-1ce8 1ced 1cf2-1cf4 1cf7-1cf9 1dc0-1dc9 1dcb-1dd1 "
        "1df5-1dff 200b-200f 202a-202e 2060-2064 2066-206f 20d0-20f0 2cef-2cf1 2d7f 302a-302f 3099-309a a66f-a672 "
        "a67c-a67d a6f0-a6f1 a80b a880-a881 a8c5 a8e0-a8f1 a92b-a92d a980-a983 a9b3 aabf aac1 abec fb1e fc5e-fc63 "
        "fcf2-fcf4 fe00-fe0f fe20-fe2f fe70-fe74 fe76-fe7f feff ff9e-ff9f fff9-fffb 101fd 102e0 10a0d-10a0f "
        "10a38-10a3a 10ae5-10ae6 10d24-10d27 10d6a-10d6d 10eab-10eac 10efc-10eff 10f46-10f50 10f82-10f85 11000-11002 "
        "11080-11082 110ba 110bd 110cd 11100-11102 11173 11180-11182 111c9-111cc 111cf 11234 11236-11237 1123e 112df "
        "112e9 11300-11303 1133b-1133c 11366-1136c 11370-11374 113ca 113cc-113cd 113d2 113e1-113e2 11443-11446 1145e "
        "114bf-114c1 114c3 115bc-115be 115c0 1163d-1163e 11640 116ab-116ac 116b7 11837-11838 1183a 1193b-1193c 11943 "
        "119de-119df 11a33 11a35-11a39 11a96-11a98 11c3c-11c3e 11cb5-11cb6 11d40-11d43 11d95-11d96 11f00-11f01 11f03 "
        "11f5a 13430-13440 13447-13455 1612d 16af0-16af4 16b30-16b36 16fe4 16ff0-16ff1 1bc9d-1bc9e 1bca0-1bca3 "
        "1cf00-1cf2d 1cf30-1cf46 1d165-1d169 1d16d-1d182 1d185-1d18b 1d1aa-1d1ad 1d242-1d244 1da00-1da36 1da3b-1da6c "
        "1da75 1da84 1da9b-1da9f 1daa1-1daaf 1e130-1e136 1e2ae 1e2ec-1e2ef 1e4ec-1e4ef 1e5ee-1e5ef 1e8d0-1e8d6 "
        "1e944-1e94a e0001 e0020-e007f e0100-e01ef"
    ),
    " ": "a0 1680 2000-200a 202f 205f 3000",
    "!": "fe15 fe57 ff01",
    "\"": "5f4 201c-201f 2e42 301d-301f ff02",
    "#": "fe5f ff03",
    "$": "fe69 ff04",
    "%": "fe6a ff05",
    "&": "fe60 ff06",
    "'": "5f3 2018-201b ff07",
    "(": "207d 208d fe35 fe59 ff08",
    ")": "207e 208e fe36 fe5a ff09",
    "*": "fe61 ff0a",
    "+": "207a 208a fb29 fe62 ff0b",
    ",": "fe10 fe50 ff0c",
    "-": "fe63 ff0d",
    ".": "2024 fe52 ff0e",
    "/": "ff0f",
    "0": (
        "660 6f0 7c0 966 9e6 a66 ae6 b66 be6 c66 c78 ce6 d66 de6 e50 ed0 f20 f33 1040 1090 17e0 17f0 1810 1946 19d0 "
        "1a80 1a90 1b50 1bb0 1c40 1c50 2070 2080 24ea 24ff 3007 a620 a8d0 a900 a9d0 a9f0 aa50 abf0 ff10 1018a 104a0 "
        "10d30 10d40 11066 110f0 11136 111d0 112f0 11450 114d0 11650 116c0 116d0 116da 11730 118e0 11950 11bf0 11c50 "
        "11d50 11da0 11f50 16130 16a60 16ac0 16b50 16d70 16e80 1ccf0 1d2c0 1d2e0 1d7ce 1d7d8 1d7e2 1d7ec 1d7f6 1e140 "
        "1e2f0 1e4f0 1e5f1 1e950 1f10b-1f10c 1fbf0"
    ),
    "1": (
        "b9 661 6f1 7c1 967 9e7 a67 ae7 b67 be7 c67 c79 c7c ce7 d67 de7 e51 ed1 f21 f2a 1041 1091 1369 17e1 17f1 1811 "
        "1947 19d1 19da 1a81 1a91 1b51 1bb1 1c41 1c51 2081 2460 24f5 2776 2780 278a 3021 a621 a8d1 a901 a9d1 a9f1 "
        "aa51 abf1 ff11 10107 10142 10158-1015a 102e1 10320 103d1 104a1 10858 10879 108a7 108fb 10916 109c0 10a40 "
        "10a7d 10a9d 10aeb 10b58 10b78 10ba9 10cfa 10d31 10d41 10e60 10f1d 10f51 10fc5 11052 11067 110f1 11137 111d1 "
        "111e1 112f1 11451 114d1 11651 116c1 116d1 116db 11731 118e1 11951 11bf1 11c51 11c5a 11d51 11da1 11f51 12415 "
        "1241e 1242c 12434 1244f 12458 16131 16a61 16ac1 16b51 16d71 16e81 16e94 1ccf1 1d2c1 1d2e1 1d360 1d372 1d377 "
        "1d7cf 1d7d9 1d7e3 1d7ed 1d7f7 1e141 1e2f1 1e4f1 1e5f2 1e8c7 1e951 1ec71 1eca3 1ecb1 1ed01 1fbf1"
    ),
    "2": (
        "b2 662 6f2 7c2 968 9e8 a68 ae8 b68 be8 c68 c7a c7d ce8 d68 de8 e52 ed2 f22 f2b 1042 1092 136a 17e2 17f2 1812 "
        "1948 19d2 1a82 1a92 1b52 1bb2 1c42 1c52 2082 2461 24f6 2777 2781 278b 3022 a622 a8d2 a902 a9d2 a9f2 aa52 "
        "abf2 ff12 10108 1015b-1015e 102e2 103d2 104a2 10859 1087a 108a8 1091a 109c1 10a41 10b59 10b79 10baa 10d32 "
        "10d42 10e61 10f1e 10fc6 11053 11068 110f2 11138 111d2 111e2 112f2 11452 114d2 11652 116c2 116d2 116dc 11732 "
        "118e2 11952 11bf2 11c52 11c5b 11d52 11da2 11f52 12400 12416 1241f 12423 1242d 12435 1244a 12450 12456 12459 "
        "16132 16a62 16ac2 16b52 16d72 16e82 16e95 1ccf2 1d2c2 1d2e2 1d361 1d373 1d7d0 1d7da 1d7e4 1d7ee 1d7f8 1e142 "
        "1e2f2 1e4f2 1e5f3 1e8c8 1e952 1ec72 1eca4 1ecb2 1ed02 1ed2f 1fbf2"
    ),
    "3": (
        "b3 663 6f3 7c3 969 9e9 a69 ae9 b69 be9 c69 c7b c7e ce9 d69 de9 e53 ed3 f23 f2c 1043 1093 136b 17e3 17f3 1813 "
        "1949 19d3 1a83 1a93 1b53 1bb3 1c43 1c53 2083 2462 24f7 2778 2782 278c 3023 a623 a8d3 a903 a9d3 a9f3 aa53 "
        "abf3 ff13 10109 102e3 104a3 1085a 1087b 108a9 1091b 109c2 10a42 10b5a 10b7a 10bab 10d33 10d43 10e62 10f1f "
        "10fc7 11054 11069 110f3 11139 111d3 111e3 112f3 11453 114d3 11653 116c3 116d3 116dd 11733 118e3 11953 11bf3 "
        "11c53 11c5c 11d53 11da3 11f53 12401 12408 12417 12420 12424-12425 1242e-1242f 12436-12437 1243a-1243b 1244b "
        "12451 12457 16133 16a63 16ac3 16b53 16d73 16e83 16e96 1ccf3 1d2c3 1d2e3 1d362 1d374 1d7d1 1d7db 1d7e5 1d7ef "
        "1d7f9 1e143 1e2f3 1e4f3 1e5f4 1e8c9 1e953 1ec73 1eca5 1ed03 1ed30 1fbf3"
    ),
    "4": (
        "664 6f4 7c4 96a 9ea a6a aea b6a bea c6a cea d6a dea e54 ed4 f24 f2d 1044 1094 136c 17e4 17f4 1814 194a 19d4 "
        "1a84 1a94 1b54 1bb4 1c44 1c54 2074 2084 2463 24f8 2779 2783 278d 3024 a624 a8d4 a904 a9d4 a9f4 aa54 abf4 "
        "ff14 1010a 102e4 104a4 1087c 108aa-108ab 109c3 10a43 10b5b 10b7b 10bac 10d34 10d44 10e63 10f20 10fc8 11055 "
        "1106a 110f4 1113a 111d4 111e4 112f4 11454 114d4 11654 116c4 116d4 116de 11734 118e4 11954 11bf4 11c54 11c5d "
        "11d54 11da4 11f54 12402 12409 1240f 12418 12421 12426 12430 12438 1243c-1243f 1244c 12452-12453 12469 16134 "
        "16a64 16ac4 16b54 16d74 16e84 1ccf4 1d2c4 1d2e4 1d363 1d375 1d7d2 1d7dc 1d7e6 1d7f0 1d7fa 1e144 1e2f4 1e4f4 "
        "1e5f5 1e8ca 1e954 1ec74 1eca6 1ed04 1ed31 1fbf4"
    ),
    "5": (
        "665 6f5 7c5 96b 9eb a6b aeb b6b beb c6b ceb d6b deb e55 ed5 f25 f2e 1045 1095 136d 17e5 17f5 1815 194b 19d5 "
        "1a85 1a95 1b55 1bb5 1c45 1c55 2075 2085 2464 24f9 277a 2784 278e 3025 a625 a8d5 a905 a9d5 a9f5 aa55 abf5 "
        "ff15 1010b 10143 10148 1014f 1015f 10173 102e5 10321 104a5 1087d 108ac 108fc 109c4 10aec 10cfb 10d35 10d45 "
        "10e64 10f21 11056 1106b 110f5 1113b 111d5 111e5 112f5 11455 114d5 11655 116c5 116d5 116df 11735 118e5 11955 "
        "11bf5 11c55 11c5e 11d55 11da5 11f55 12403 1240a 12410 12419 12422 12427 12431 12439 1244d 12454-12455 1246a "
        "16135 16a65 16ac5 16b55 16d75 16e85 1ccf5 1d2c5 1d2e5 1d364 1d376 1d378 1d7d3 1d7dd 1d7e7 1d7f1 1d7fb 1e145 "
        "1e2f5 1e4f5 1e5f6 1e8cb 1e955 1ec75 1eca7 1ed05 1ed32 1fbf5"
    ),
    "6": (
        "666 6f6 7c6 96c 9ec a6c aec b6c bec c6c cec d6c dec e56 ed6 f26 f2f 1046 1096 136e 17e6 17f6 1816 194c 19d6 "
        "1a86 1a96 1b56 1bb6 1c46 1c56 2076 2086 2185 2465 24fa 277b 2785 278f 3026 a626 a8d6 a906 a9d6 a9f6 aa56 "
        "abf6 ff16 1010c 102e6 104a6 109c5 10d36 10d46 10e65 11057 1106c 110f6 1113c 111d6 111e6 112f6 11456 114d6 "
        "11656 116c6 116d6 116e0 11736 118e6 11956 11bf6 11c56 11c5f 11d56 11da6 11f56 12404 1240b 12411 1241a 12428 "
        "12440 1244e 1246b 16136 16a66 16ac6 16b56 16d76 16e86 1ccf6 1d2c6 1d2e6 1d365 1d7d4 1d7de 1d7e8 1d7f2 1d7fc "
        "1e146 1e2f6 1e4f6 1e5f7 1e8cc 1e956 1ec76 1eca8 1ed06 1ed33 1fbf6"
    ),
    "7": (
        "667 6f7 7c7 96d 9ed a6d aed b6d bed c6d ced d6d ded e57 ed7 f27 f30 1047 1097 136f 17e7 17f7 1817 194d 19d7 "
        "1a87 1a97 1b57 1bb7 1c47 1c57 2077 2087 2466 24fb 277c 2786 2790 3027 a627 a8d7 a907 a9d7 a9f7 aa57 abf7 "
        "ff17 1010d 102e7 104a7 109c6 10d37 10d47 10e66 11058 1106d 110f7 1113d 111d7 111e7 112f7 11457 114d7 11657 "
        "116c7 116d7 116e1 11737 118e7 11957 11bf7 11c57 11c60 11d57 11da7 11f57 12405 1240c 12412 1241b 12429 "
        "12441-12443 1246c 16137 16a67 16ac7 16b57 16d77 16e87 1ccf7 1d2c7 1d2e7 1d366 1d7d5 1d7df 1d7e9 1d7f3 1d7fd "
        "1e147 1e2f7 1e4f7 1e5f8 1e8cd 1e957 1ec77 1eca9 1ed07 1ed34 1fbf7"
    ),
    "8": (
        "668 6f8 7c8 96e 9ee a6e aee b6e bee c6e cee d6e dee e58 ed8 f28 f31 1048 1098 1370 17e8 17f8 1818 194e 19d8 "
        "1a88 1a98 1b58 1bb8 1c48 1c58 2078 2088 2467 24fc 277d 2787 2791 3028 a628 a8d8 a908 a9d8 a9f8 aa58 abf8 "
        "ff18 1010e 102e8 104a8 109c7 10d38 10d48 10e67 11059 1106e 110f8 1113e 111d8 111e8 112f8 11458 114d8 11658 "
        "116c8 116d8 116e2 11738 118e8 11958 11bf8 11c58 11c61 11d58 11da8 11f58 12406 1240d 12413 1241c 1242a "
        "12444-12445 1246d 16138 16a68 16ac8 16b58 16d78 16e88 1ccf8 1d2c8 1d2e8 1d367 1d7d6 1d7e0 1d7ea 1d7f4 1d7fe "
        "1e148 1e2f8 1e4f8 1e5f9 1e8ce 1e958 1ec78 1ecaa 1ed08 1ed35 1fbf8"
    ),
    "9": (
        "669 6f9 7c9 96f 9ef a6f aef b6f bef c6f cef d6f def e59 ed9 f29 f32 1049 1099 1371 17e9 17f9 1819 194f 19d9 "
        "1a89 1a99 1b59 1bb9 1c49 1c59 2079 2089 2468 24fd 277e 2788 2792 3029 a629 a8d9 a909 a9d9 a9f9 aa59 abf9 "
        "ff19 1010f 102e9 104a9 109c8 10d39 10d49 10e68 1105a 1106f 110f9 1113f 111d9 111e9 112f9 11459 114d9 11659 "
        "116c9 116d9 116e3 11739 118e9 11959 11bf9 11c59 11c62 11d59 11da9 11f59 12407 1240e 12414 1241d 1242b "
        "12446-12449 1246e 16139 16a69 16ac9 16b59 16d79 16e89 1ccf9 1d2c9 1d2e9 1d368 1d7d7 1d7e1 1d7eb 1d7f5 1d7ff "
        "1e149 1e2f9 1e4f9 1e5fa 1e8cf 1e959 1ec79 1ecab 1ed09 1ed36 1fbf9"
    ),
    ":": "fe13 fe55 ff1a",
    ";": "37e fe14 fe54 ff1b",
    "<": "226e fe64 ff1c",
    "=": "207c 208c 2260 fe66 ff1d",
    ">": "226f fe65 ff1e",
    "?": "fe16 fe56 ff1f",
    "@": "fe6b ff20",
    "[": "fe47 ff3b",
    "\\": "fe68 ff3c",
    "]": "fe48 ff3d",
    "^": "ff3e",
    "_": "fe33-fe34 fe4d-fe4f ff3f",
    "`": "1fef ff40",
    "a": (
        "aa c0-c5 e0-e5 100-105 1cd-1ce 1de-1e1 1fa-1fb 200-203 226-227 363 1d2c 1d43 1dd3 1df2 1e00-1e01 1ea0-1eb7 "
        "2090 212b 24b6 24d0 a79a-a79b a7c0-a7c1 ff21 ff41 1ccd6 1d400 1d41a 1d434 1d44e 1d468 1d482 1d49c 1d4b6 "
        "1d4d0 1d4ea 1d504 1d51e 1d538 1d552 1d56c 1d586 1d5a0 1d5ba 1d5d4 1d5ee 1d608 1d622 1d63c 1d656 1d670 1d68a "
        "1f130 1f150 1f170"
    ),
    "b": (
        "1d2e 1d47 1de8 1e02-1e07 212c 24b7 24d1 ff22 ff42 1ccd7 1d401 1d41b 1d435 1d44f 1d469 1d483 1d4b7 1d4d1 "
        "1d4eb 1d505 1d51f 1d539 1d553 1d56d 1d587 1d5a1 1d5bb 1d5d5 1d5ef 1d609 1d623 1d63d 1d657 1d671 1d68b 1f131 "
        "1f151 1f171"
    ),
    "c": (
        "c7 e7 106-10d 368 1d9c 1dd7 1e08-1e09 2102 212d 216d 217d 24b8 24d2 a7f2 ff23 ff43 1ccd8 1d402 1d41c 1d436 "
        "1d450 1d46a 1d484 1d49e 1d4b8 1d4d2 1d4ec 1d520 1d554 1d56e 1d588 1d5a2 1d5bc 1d5d6 1d5f0 1d60a 1d624 1d63e "
        "1d658 1d672 1d68c 1f12b 1f132 1f152 1f172"
    ),
    "d": (
        "d0 f0 10e-111 369 1d30 1d48 1d9e 1dd8-1dd9 1e0a-1e13 2145-2146 216e 217e 24b9 24d3 a779-a77a ff24 ff44 1ccd9 "
        "1d403 1d41d 1d437 1d451 1d46b 1d485 1d49f 1d4b9 1d4d3 1d4ed 1d507 1d521 1d53b 1d555 1d56f 1d589 1d5a3 1d5bd "
        "1d5d7 1d5f1 1d60b 1d625 1d63f 1d659 1d673 1d68d 1f133 1f153 1f173 1f1a5"
    ),
    "e": (
        "c8-cb e8-eb 112-11b 204-207 228-229 364 1d31 1d49 1e14-1e1d 1eb8-1ec7 2091 212f-2130 2147 24ba 24d4 ff25 "
        "ff45 1ccda 1d404 1d41e 1d438 1d452 1d46c 1d486 1d4d4 1d4ee 1d508 1d522 1d53c 1d556 1d570 1d58a 1d5a4 1d5be "
        "1d5d8 1d5f2 1d60c 1d626 1d640 1d65a 1d674 1d68e 1f134 1f154 1f174"
    ),
    "f": (
        "1da0 1deb 1e1e-1e1f 2131 24bb 24d5 a77b-a77c a7f3 ff26 ff46 1ccdb 1d405 1d41f 1d439 1d453 1d46d 1d487 1d4bb "
        "1d4d5 1d4ef 1d509 1d523 1d53d 1d557 1d571 1d58b 1d5a5 1d5bf 1d5d9 1d5f3 1d60d 1d627 1d641 1d65b 1d675 1d68f "
        "1f135 1f155 1f175"
    ),
    "g": (
        "11c-123 1e6-1e7 1f4-1f5 1acc 1d33 1d4d 1d79 1dda 1e20-1e21 210a 24bc 24d6 a77d a7a0-a7a1 ff27 ff47 1ccdc "
        "1d406 1d420 1d43a 1d454 1d46e 1d488 1d4a2 1d4d6 1d4f0 1d50a 1d524 1d53e 1d558 1d572 1d58c 1d5a6 1d5c0 1d5da "
        "1d5f4 1d60e 1d628 1d642 1d65c 1d676 1d690 1f136 1f156 1f176"
    ),
    "h": (
        "124-127 21e-21f 2b0 36a 1d34 1e22-1e2b 1e96 2095 210b-210f 24bd 24d7 a7f8 ff28 ff48 10795 1ccdd 1d407 1d421 "
        "1d43b 1d46f 1d489 1d4bd 1d4d7 1d4f1 1d525 1d559 1d573 1d58d 1d5a7 1d5c1 1d5db 1d5f5 1d60f 1d629 1d643 1d65d "
        "1d677 1d691 1f137 1f157 1f177"
    ),
    "i": (
        "cc-cf ec-ef 128-130 1cf-1d0 208-20b 365 1d35 1d62 1e2c-1e2f 1ec8-1ecb 2071 2110-2111 2139 2148 2160 2170 "
        "24be 24d8 ff29 ff49 1ccde 1d408 1d422 1d43c 1d456 1d470 1d48a 1d4be 1d4d8 1d4f2 1d526 1d540 1d55a 1d574 "
        "1d58e 1d5a8 1d5c2 1d5dc 1d5f6 1d610 1d62a 1d644 1d65e 1d678 1d692 1f138 1f158 1f178"
    ),
    "j": (
        "134-135 1f0 2b2 1d36 2149 24bf 24d9 2c7c ff2a ff4a 1ccdf 1d409 1d423 1d43d 1d457 1d471 1d48b 1d4a5 1d4bf "
        "1d4d9 1d4f3 1d50d 1d527 1d541 1d55b 1d575 1d58f 1d5a9 1d5c3 1d5dd 1d5f7 1d611 1d62b 1d645 1d65f 1d679 1d693 "
        "1f139 1f159 1f179"
    ),
    "k": (
        "136-137 1e8-1e9 1d37 1d4f 1ddc 1e30-1e35 2096 212a 24c0 24da a7a2-a7a3 ff2b ff4b 1cce0 1d40a 1d424 1d43e "
        "1d458 1d472 1d48c 1d4a6 1d4c0 1d4da 1d4f4 1d50e 1d528 1d542 1d55c 1d576 1d590 1d5aa 1d5c4 1d5de 1d5f8 1d612 "
        "1d62c 1d646 1d660 1d67a 1d694 1f13a 1f15a 1f17a"
    ),
    "l": (
        "139-142 2e1 1d38 1ddd 1e36-1e3d 2097 2112-2113 216c 217c 24c1 24db ff2c ff4c 1cce1 1d40b 1d425 1d43f 1d459 "
        "1d473 1d48d 1d4c1 1d4db 1d4f5 1d50f 1d529 1d543 1d55d 1d577 1d591 1d5ab 1d5c5 1d5df 1d5f9 1d613 1d62d 1d647 "
        "1d661 1d67b 1d695 1f13b 1f15b 1f17b"
    ),
    "m": (
        "36b 1d39 1d50 1e3e-1e43 2098 2133 216f 217f 24c2 24dc ff2d ff4d 1cce2 1d40c 1d426 1d440 1d45a 1d474 1d48e "
        "1d4c2 1d4dc 1d4f6 1d510 1d52a 1d544 1d55e 1d578 1d592 1d5ac 1d5c6 1d5e0 1d5fa 1d614 1d62e 1d648 1d662 1d67c "
        "1d696 1f13c 1f15c 1f17c"
    ),
    "n": (
        "d1 f1 143-148 1f8-1f9 1d3a 1de0 1e44-1e4b 207f 2099 2115 24c3 24dd a7a4-a7a5 ff2e ff4e 1cce3 1d40d 1d427 "
        "1d441 1d45b 1d475 1d48f 1d4a9 1d4c3 1d4dd 1d4f7 1d511 1d52b 1d55f 1d579 1d593 1d5ad 1d5c7 1d5e1 1d5fb 1d615 "
        "1d62f 1d649 1d663 1d67d 1d697 1f13d 1f15d 1f17d"
    ),
    "o": (
        "ba d2-d6 d8 f2-f6 f8 14c-151 1a0-1a1 1d1-1d2 1ea-1ed 1fe-1ff 20c-20f 22a-231 366 1d3c 1d52 1ded 1df3 "
        "1e4c-1e53 1ecc-1ee3 2092 2134 24c4 24de a79c-a79d ff2f ff4f 107a2 1cce4 1d40e 1d428 1d442 1d45c 1d476 1d490 "
        "1d4aa 1d4de 1d4f8 1d512 1d52c 1d546 1d560 1d57a 1d594 1d5ae 1d5c8 1d5e2 1d5fc 1d616 1d630 1d64a 1d664 1d67e "
        "1d698 1f13e 1f15e 1f17e"
    ),
    "p": (
        "1d3e 1d56 1dee 1e54-1e57 209a 2119 24c5 24df ff30 ff50 1cce5 1d40f 1d429 1d443 1d45d 1d477 1d491 1d4ab 1d4c5 "
        "1d4df 1d4f9 1d513 1d52d 1d561 1d57b 1d595 1d5af 1d5c9 1d5e3 1d5fd 1d617 1d631 1d64b 1d665 1d67f 1d699 1f13f "
        "1f15f 1f17f 1f18a"
    ),
    "q": (
        "211a 24c6 24e0 a7f4 ff31 ff51 107a5 1cce6 1d410 1d42a 1d444 1d45e 1d478 1d492 1d4ac 1d4c6 1d4e0 1d4fa 1d514 "
        "1d52e 1d562 1d57c 1d596 1d5b0 1d5ca 1d5e4 1d5fe 1d618 1d632 1d64c 1d666 1d680 1d69a 1f140 1f160 1f180"
    ),
    "r": (
        "154-159 210-213 2b3 36c 1acd 1d3f 1d63 1dca 1de3 1e58-1e5f 211b-211d 24c7 24e1 a75a-a75b a782-a783 a7a6-a7a7 "
        "ff32 ff52 1cce7 1d411 1d42b 1d445 1d45f 1d479 1d493 1d4c7 1d4e1 1d4fb 1d52f 1d563 1d57d 1d597 1d5b1 1d5cb "
        "1d5e5 1d5ff 1d619 1d633 1d64d 1d667 1d681 1d69b 1f12c 1f141 1f161 1f181"
    ),
    "s": (
        "15a-161 17f 218-219 2e2 1de4-1de5 1e60-1e69 1e9b 209b 24c8 24e2 a784-a785 a7a8-a7a9 a7d8-a7d9 ff33 ff53 "
        "1cce8 1d412 1d42c 1d446 1d460 1d47a 1d494 1d4ae 1d4c8 1d4e2 1d4fc 1d516 1d530 1d54a 1d564 1d57e 1d598 1d5b2 "
        "1d5cc 1d5e6 1d600 1d61a 1d634 1d64e 1d668 1d682 1d69c 1f142 1f162 1f182"
    ),
    "t": (
        "162-165 21a-21b 36d 1ace 1d40 1d57 1e6a-1e71 1e97 209c 24c9 24e3 a786-a787 ff34 ff54 1cce9 1d413 1d42d 1d447 "
        "1d461 1d47b 1d495 1d4af 1d4c9 1d4e3 1d4fd 1d517 1d531 1d54b 1d565 1d57f 1d599 1d5b3 1d5cd 1d5e7 1d601 1d61b "
        "1d635 1d64f 1d669 1d683 1d69d 1f143 1f163 1f183"
    ),
    "u": (
        "d9-dc f9-fc 168-173 1af-1b0 1d3-1dc 214-217 367 1d41 1d58 1d64 1df0 1df4 1e72-1e7b 1ee4-1ef1 24ca 24e4 "
        "a79e-a79f ff35 ff55 1ccea 1d414 1d42e 1d448 1d462 1d47c 1d496 1d4b0 1d4ca 1d4e4 1d4fe 1d518 1d532 1d54c "
        "1d566 1d580 1d59a 1d5b4 1d5ce 1d5e8 1d602 1d61c 1d636 1d650 1d66a 1d684 1d69e 1f144 1f164 1f184"
    ),
    "v": (
        "36e 1d5b 1d65 1e7c-1e7f 2164 2174 24cb 24e5 2c7d ff36 ff56 1cceb 1d415 1d42f 1d449 1d463 1d47d 1d497 1d4b1 "
        "1d4cb 1d4e5 1d4ff 1d519 1d533 1d54d 1d567 1d581 1d59b 1d5b5 1d5cf 1d5e9 1d603 1d61d 1d637 1d651 1d66b 1d685 "
        "1d69f 1f145 1f165 1f185"
    ),
    "w": (
        "174-175 2b7 1abf 1d42 1df1 1e80-1e89 1e98 24cc 24e6 a7c2-a7c3 ff37 ff57 1ccec 1d416 1d430 1d44a 1d464 1d47e "
        "1d498 1d4b2 1d4cc 1d4e6 1d500 1d51a 1d534 1d54e 1d568 1d582 1d59c 1d5b6 1d5d0 1d5ea 1d604 1d61e 1d638 1d652 "
        "1d66c 1d686 1d6a0 1f146 1f166 1f186"
    ),
    "x": (
        "2e3 36f 1e8a-1e8d 2093 2169 2179 24cd 24e7 ff38 ff58 1cced 1d417 1d431 1d44b 1d465 1d47f 1d499 1d4b3 1d4cd "
        "1d4e7 1d501 1d51b 1d535 1d54f 1d569 1d583 1d59d 1d5b7 1d5d1 1d5eb 1d605 1d61f 1d639 1d653 1d66d 1d687 1d6a1 "
        "1f147 1f167 1f187"
    ),
    "y": (
        "dd fd ff 176-178 232-233 2b8 1e8e-1e8f 1e99 1ef2-1ef9 24ce 24e8 ff39 ff59 1ccee 1d418 1d432 1d44c 1d466 "
        "1d480 1d49a 1d4b4 1d4ce 1d4e8 1d502 1d51c 1d536 1d550 1d56a 1d584 1d59e 1d5b8 1d5d2 1d5ec 1d606 1d620 1d63a "
        "1d654 1d66e 1d688 1d6a2 1f148 1f168 1f188"
    ),
    "z": (
        "179-17e 1dbb 1de6 1e90-1e95 2124 2128 24cf 24e9 ff3a ff5a 1ccef 1d419 1d433 1d44d 1d467 1d481 1d49b 1d4b5 "
        "1d4cf 1d4e9 1d503 1d537 1d56b 1d585 1d59f 1d5b9 1d5d3 1d5ed 1d607 1d621 1d63b 1d655 1d66f 1d689 1d6a3 1f149 "
        "1f169 1f189"
    ),
    "{": "fe37 fe5b ff5b",
    "|": "ff5c",
    "}": "fe38 fe5c ff5d",
    "~": "ff5e",
    "!!": "203c",
    "!?": "2049",
    "..": "2025 fe30",
    "0,": "1f101",
    "0.": "1f100",
    "1,": "1f102",
    "1.": "2488",
    "10": "2469 24fe 277f 2789 2793 3248",
    "11": "246a 24eb",
    "12": "246b 24ec",
    "13": "246c 24ed",
    "14": "246d 24ee",
    "15": "246e 24ef",
    "16": "246f 24f0",
    "17": "2470 24f1",
    "18": "2471 24f2",
    "19": "2472 24f3",
    "2,": "1f103",
    "2.": "2489",
    "20": "2473 24f4 3249",
    "21": "3251",
    "22": "3252",
    "23": "3253",
    "24": "3254",
    "25": "3255",
    "26": "3256",
    "27": "3257",
    "28": "3258",
    "29": "3259",
    "2k": "1f19d",
    "3,": "1f104",
    "3.": "248a",
    "30": "324a 325a",
    "31": "325b",
    "32": "325c",
    "33": "325d",
    "34": "325e",
    "35": "325f",
    "36": "32b1",
    "37": "32b2",
    "38": "32b3",
    "39": "32b4",
    "3d": "1f19b",
    "4,": "1f105",
    "4.": "248b",
    "40": "324b 32b5",
    "41": "32b6",
    "42": "32b7",
    "43": "32b8",
    "44": "32b9",
    "45": "32ba",
    "46": "32bb",
    "47": "32bc",
    "48": "32bd",
    "49": "32be",
    "4k": "1f19e",
    "5,": "1f106",
    "5.": "248c",
    "50": "324c 32bf",
    "6,": "1f107",
    "6.": "248d",
    "60": "324d",
    "7,": "1f108",
    "7.": "248e",
    "70": "324e",
    "8,": "1f109",
    "8.": "248f",
    "80": "324f",
    "8k": "1f19f",
    "9,": "1f10a",
    "9.": "2490",
    "==": "2a75",
    "?!": "2048",
    "??": "2047",
    "aa": "a732-a733 10780",
    "ab": "1f18e",
    "ae": "c6 e6 1e2-1e3 1fc-1fd 1d2d 1dd4 10783",
    "ao": "1dd5 a734-a735",
    "au": "3373 a736-a737",
    "av": "1dd6 a738-a73b",
    "ay": "a73c-a73d",
    "bq": "33c3",
    "cc": "33c4",
    "cd": "33c5 1f12d",
    "cl": "1f191",
    "cm": "339d",
    "da": "3372",
    "db": "238 33c8",
    "dj": "1f190",
    "dl": "3397",
    "dm": "3377",
    "dz": "1c4-1c6 1f1-1f3 2a3 10787",
    "ev": "32ce",
    "ff": "fb00",
    "fi": "fb01",
    "fl": "fb02",
    "fm": "3399",
    "gb": "3387",
    "gy": "33c9",
    "ha": "33ca",
    "hc": "1f1a6",
    "hg": "32cc",
    "hp": "33cb",
    "hv": "1f14a",
    "hz": "3390",
    "ic": "1f18b",
    "id": "1f194",
    "ii": "2161 2171",
    "ij": "132-133",
    "in": "33cc",
    "iu": "337a",
    "iv": "2163 2173",
    "ix": "2168 2178",
    "ka": "3384",
    "kb": "3385",
    "kg": "338f",
    "kk": "33cd",
    "kl": "3398",
    "km": "339e 33ce",
    "kt": "33cf",
    "kv": "33b8",
    "kw": "33be",
    "lj": "1c7-1c9",
    "ll": "1efa-1efb",
    "lm": "33d0",
    "ln": "33d1",
    "ls": "2aa 10799",
    "lx": "33d3",
    "lz": "2ab 1079a",
    "m2": "33a1",
    "m3": "33a5",
    "ma": "3383",
    "mb": "3386 33d4",
    "mc": "1f16a",
    "md": "1f16b",
    "mg": "338e",
    "ml": "3396",
    "mm": "339c",
    "mr": "1f16c",
    "ms": "33b3",
    "mv": "33b7 33b9 1f14b",
    "mw": "33bd 33bf",
    "na": "3381",
    "nf": "338b",
    "ng": "1f196",
    "nj": "1ca-1cc",
    "nm": "339a",
    "no": "2116",
    "ns": "33b1",
    "nv": "33b5",
    "nw": "33bb",
    "oe": "152-153 a7f9",
    "ok": "1f197",
    "oo": "a74e-a74f",
    "ov": "3375",
    "pa": "3380 33a9 1f18c",
    "pc": "3376",
    "pf": "338a",
    "ph": "33d7",
    "pr": "33da",
    "ps": "33b0",
    "pv": "33b4",
    "pw": "33ba",
    "qp": "239",
    "rs": "20a8",
    "sa": "1f18d",
    "sd": "1f14c",
    "sm": "2120",
    "sr": "33db",
    "ss": "df 1e9e 1f14d",
    "st": "fb05-fb06",
    "sv": "33dc",
    "th": "1d7a",
    "tm": "2122",
    "ts": "1be 2a6 107ac",
    "tz": "a728-a729",
    "vi": "2165 2175",
    "vs": "1f19a",
    "vy": "a760-a761",
    "wb": "33dd",
    "wc": "1f14f 1f18f",
    "wz": "1f12e",
    "xi": "216a 217a",
    "zw": "18d",
    "(1)": "2474",
    "(2)": "2475",
    "(3)": "2476",
    "(4)": "2477",
    "(5)": "2478",
    "(6)": "2479",
    "(7)": "247a",
    "(8)": "247b",
    "(9)": "247c",
    "(a)": "249c 1f110",
    "(b)": "249d 1f111",
    "(c)": "249e 1f112",
    "(d)": "249f 1f113",
    "(e)": "24a0 1f114",
    "(f)": "24a1 1f115",
    "(g)": "24a2 1f116",
    "(h)": "24a3 1f117",
    "(i)": "24a4 1f118",
    "(j)": "24a5 1f119",
    "(k)": "24a6 1f11a",
    "(l)": "24a7 1f11b",
    "(m)": "24a8 1f11c",
    "(n)": "24a9 1f11d",
    "(o)": "24aa 1f11e",
    "(p)": "24ab 1f11f",
    "(q)": "24ac 1f120",
    "(r)": "24ad 1f121",
    "(s)": "24ae 1f122",
    "(t)": "24af 1f123",
    "(u)": "24b0 1f124",
    "(v)": "24b1 1f125",
    "(w)": "24b2 1f126",
    "(x)": "24b3 1f127",
    "(y)": "24b4 1f128",
    "(z)": "24b5 1f129",
    "...": "2026 fe19",
    "10.": "2491",
    "11.": "2492",
    "12.": "2493",
    "13.": "2494",
    "14.": "2495",
    "15.": "2496",
    "16.": "2497",
    "17.": "2498",
    "18.": "2499",
    "19.": "249a",
    "20.": "249b",
    "5.1": "1f1a0",
    "60p": "1f1a3",
    "7.1": "1f1a1",
    "::=": "2a74",
    "===": "2a76",
    "a/c": "2100",
    "a/s": "2101 214d",
    "bar": "3374",
    "c/o": "2105",
    "c/u": "2106",
    "cal": "3388",
    "cm2": "33a0",
    "cm3": "33a4",
    "co.": "33c7",
    "dm2": "3378",
    "dm3": "3379",
    "erg": "32cd",
    "fax": "213b",
    "ffi": "fb03",
    "ffl": "fb04",
    "gal": "33ff",
    "ghz": "3393",
    "gpa": "33ac",
    "hdr": "1f1a7",
    "hpa": "3371",
    "iii": "2162 2172",
    "khz": "3391",
    "km2": "33a2",
    "km3": "33a6",
    "kpa": "33aa",
    "log": "33d2",
    "ltd": "32cf",
    "mhz": "3392",
    "mil": "33d5",
    "mm2": "339f",
    "mm3": "33a3",
    "mol": "33d6",
    "mpa": "33ab",
    "new": "1f195",
    "ppm": "33d9",
    "ppv": "1f14e",
    "pte": "3250",
    "pts": "20a7",
    "rad": "33ad",
    "shv": "1f1aa",
    "sos": "1f198",
    "tel": "2121",
    "thz": "3394",
    "uhd": "1f1ab",
    "up!": "1f199",
    "vii": "2166 2176",
    "vod": "1f1ac",
    "xii": "216b 217b",
    "(10)": "247d",
    "(11)": "247e",
    "(12)": "247f",
    "(13)": "2480",
    "(14)": "2481",
    "(15)": "2482",
    "(16)": "2483",
    "(17)": "2484",
    "(18)": "2485",
    "(19)": "2486",
    "(20)": "2487",
    "120p": "1f1a4",
    "22.2": "1f1a2",
    "a.m.": "33c2",
    "cool": "1f192",
    "free": "1f193",
    "kcal": "3389",
    "p.m.": "33d8",
    "viii": "2167 2177",
    "hi res": "1f1a8",
    "2nd scr": "1f19c",
    "lossless": "1f1a9",
}
