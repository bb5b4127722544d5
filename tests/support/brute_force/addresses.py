"""Reference implementations of the address register jobs. Each address is compared with every register line."""

from __future__ import annotations

from types import SimpleNamespace

from tests.support.brute_force.tables import group_by_key
from tests.support.json_values import kind, get_field, parse, trim, typed, words


def _parse_feature(feature, **source_position):
    properties = get_field(feature, "properties")
    if kind(properties) != "object":
        return None
    string_values = {
        name: str(value)
        for name, value in properties.items()
        if type(value) in (str, int)
    }
    address_fields = {
        name: string_values.get(name, "")
        for name in ("number", "street", "city", "region", "postcode")
    }
    point = get_field(get_field(feature, "geometry"), "coordinates")
    return SimpleNamespace(
        **source_position,
        **address_fields,
        has_postcode="postcode" in string_values,
        point=point,
    )


def lines(tables, *required_fields: str) -> list:
    """Return valid, normalized address lines in file order, excluding those with any of ``required_fields`` blank."""
    parsed_lines = []
    for row in sorted(tables.rows("address_lines"), key=lambda row: row.line_no):
        if line := _parse_feature(parse(row.line_text), line_no=row.line_no):
            line.number, line.street, line.city = (
                trim(part).lower() for part in (line.number, line.street, line.city)
            )
            line.postcode, line.key = (
                trim(line.postcode),
                f"{line.number} {line.street}",
            )
            parsed_lines.append(line)
    return [
        line
        for line in parsed_lines
        if all(getattr(line, name) for name in required_fields)
    ]


def build_zipcode_lookup(tables):
    """Return a function that maps a profile document to its matched address key and zipcode."""
    postcode_by_key = {
        line.key: line.postcode for line in reversed(lines(tables, "number", "street"))
    }

    def lookup_zipcode(profile):
        address = (typed(profile, "address") or "").lower().replace(",", "")
        matching_keys = (
            [key for key in postcode_by_key if key in address or address in key]
            if "san jose" in address
            else []
        )
        best_key = min(matching_keys, key=lambda key: (-len(key), key), default=None)
        return best_key, postcode_by_key.get(best_key, "00000")

    return lookup_zipcode


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def _get_user_addresses(tables):
    return [
        (user_id, typed(profile, "address"))
        for user_id, profile in tables.documents("profile").items()
    ]


def _group_features_by_address(tables) -> dict:
    features = []
    for row in sorted(tables.rows("address_collections"), key=lambda row: row.file_no):
        if kind(items := get_field(parse(row.file_text), "features")) == "array":
            features += [
                _parse_feature(item, file_no=row.file_no, position=index)
                for index, item in enumerate(items, 1)
            ]
    return group_by_key(
        filter(None, features),
        lambda f: f"{f.number} {f.street},{f.city},{f.region}".lower(),
    )


def address_register_load(tables):
    for key, group in group_by_key(lines(tables), lambda line: line.key).items():
        yield key, group[0].postcode, group[0].line_no, len(group)


def address_collection_load(tables):
    for key, group in _group_features_by_address(tables).items():
        yield key, group[-1].postcode, group[-1].file_no, group[-1].position, len(group)


def city_street_postcodes(tables):
    city_lines = [
        line for line in lines(tables, "street", "postcode") if line.city == "san jose"
    ]
    for street, group in group_by_key(city_lines, lambda line: line.street).items():
        yield street, group[0].postcode, len(group), len(
            {line.postcode for line in group}
        )


def address_postcode_conflicts(tables):
    for key, group in group_by_key(
        lines(tables, "number", "street", "postcode"), lambda line: line.key
    ).items():
        postcodes = {line.postcode for line in group}
        cities = {line.city for line in group} - {""}
        if len(postcodes) > 1:
            yield key, len(group), len(postcodes), len(cities), group[
                0
            ].postcode, group[-1].postcode


def zipcode_enrichment(tables):
    lookup_zipcode = build_zipcode_lookup(tables)
    return (
        (user_id, *lookup_zipcode(profile))
        for user_id, profile in tables.documents("profile").items()
    )


def zipcode_enrichment_all_cities(tables):
    candidates = [
        (
            -len(words(line.key)),
            line.line_no,
            line.postcode,
            tuple(words(line.key)),
            tuple(words(line.city)),
        )
        for line in lines(tables, "postcode")
        if words(line.number) and words(line.street) and words(line.city)
    ]
    for user_id, address in _get_user_addresses(tables):
        tokens = words(address or "")
        ngrams = {
            tuple(tokens[start:end])
            for end in range(len(tokens) + 1)
            for start in range(end)
        }
        best_match = min(
            (line for line in candidates if line[3] in ngrams and line[4] in ngrams),
            default=(None, None, None),
        )
        yield user_id, best_match[1], best_match[2]


def zipcode_fuzzy_match(tables):
    lines_by_number_and_city = group_by_key(
        lines(tables, "street", "postcode"), lambda line: (line.number, line.city)
    )
    for user_id, address in _get_user_addresses(tables):
        parts = [trim(part).lower() for part in (address or "").split(",")]
        if len(parts) >= 3 and " " in parts[0]:
            number, _, street = parts[0].partition(" ")
            candidates = lines_by_number_and_city.get((number, parts[-2]), [])
            scored_matches = [
                (edit_distance(line.street, trim(street)), line.line_no, line.postcode)
                for line in candidates
            ]
            distance, line_no, postcode = min(
                (match for match in scored_matches if match[0] <= 2),
                default=(None, None, None),
            )
            yield user_id, line_no, distance, postcode


def postcode_exact_lookup(tables):
    last_feature_by_key = {
        key: group[-1] for key, group in _group_features_by_address(tables).items()
    }
    for user_id, address in _get_user_addresses(tables):
        parts = [trim(part) for part in (address or "").split(",")]
        key = (
            f"{parts[0]},{parts[-2]},{parts[-1].split(' ')[0]}".lower()
            if len(parts) >= 3
            else None
        )
        yield user_id, key, (
            last_feature_by_key[key].postcode
            if key in last_feature_by_key and last_feature_by_key[key].has_postcode
            else "UNKNOWN"
        )
