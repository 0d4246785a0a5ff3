"""The listing profile: business rules, code maps, templates and constants.

Every rule the catalogue jobs apply is a parameter held here, so a data team
can change the marketplace terms without touching operator code. The defaults
are the values the book-marketplace export uses today.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from types import MappingProxyType

# German display labels per ONIX product form code.
FORM_LABELS = MappingProxyType({
    "BA": "Buch",
    "BB": "Gebundenes Buch",
    "BC": "Taschenbuch",
    "BG": "Ledergebundenes Buch",
    "BH": "Gebundenes Buch",
    "BI": "Gebundenes Buch",
    "BP": "Buch",
    "BZ": "Buch",
    "AC": "Audio CD",
    "DA": "MP3 CD",
    "AI": "Audio DVD",
    "VI": "Video DVD",
    "VO": "Blue Ray",
    "ZE": "Spiel",
    "DG": "eBook",
    "PC": "Kalender",
})

# Marketplace category id per ONIX product form code.
FORM_CATEGORIES = MappingProxyType({
    "BA": 56,
    "BB": 56,
    "BC": 56,
    "BH": 56,
    "BG": 56,
    "BI": 56,
    "BP": 56,
    "BZ": 56,
    "AC": 27,
    "DB": 27,
    "DA": 27,
    "AI": 28,
    "VI": 24,
    "VO": 25,
    "ZE": 85,
    "DG": 116,
    "PC": 1654,
    "00": 1122,
    "ZZ": 1122,
})

# German display labels per ONIX (ISO 639-2/B) language code.
LANGUAGE_LABELS = MappingProxyType({
    "ger": "Deutsch",
    "eng": "Englisch",
    "fre": "Französisch",
    "spa": "Spanisch",
    "ita": "Italienisch",
    "fin": "Finnisch",
    "tur": "Türkisch",
    "dan": "Dänisch",
})

# German month names, January first.
GERMAN_MONTHS = (
    "Januar", "Februar", "März", "April", "Mai", "Juni",
    "Juli", "August", "September", "Oktober", "November", "Dezember",
)

# Blocked substrings per catalog field; a hit keeps the product off the marketplace.
BLOCKLIST = MappingProxyType({
    "title": ("Ron Hubbard",),
    "author": ("Jan van Helsing", "Ron Hubbard"),
    "publisher": ("Books LLC", "Chronicle Books", "Nabu Press", "Winkelried Verlag"),
    "blurb": ("Source: Wikipedia", "High Quality Content by WIKIPEDIA articles"),
    "ean": (
        "4005556186013", "3558380002666", "9783902778772", "9783902778789", "9783902778796", "9783902778802",
        "9783902778840", "9783902778857", "9783990230220", "9783990230244", "9783902778765", "9783902778796",
        "9783902778802", "9783902778857", "9783892915508", "9783456854427", "9781681766942", "9783898798907",
        "9783862486861", "9783862486854", "4020628842833", "4020628842840", "9783664356508", "9783954981830",
        "9783959490047", "9783959490504", "9783710400377", "9780875802381", "9783432102399", "9783432102412",
        "9783432102405",
    ),
})

# Characters that would break the semicolon-separated marketplace file, and their replacement.
FORBIDDEN_CHARACTERS = MappingProxyType({'"': "´", ";": "", ">": "", "<": ""})

# The 24 listing fields in the marketplace file's column order.
LISTING_FIELDS = (
    "title", "categories", "condition", "content", "quantity", "price_cents", "vat",
    "external_title_image_url", "external_image_2_url", "transport_type1", "transport_type1_provider",
    "transport_type1_price_cents", "transport_type1_number", "transport_details", "transport_time",
    "unified_transport", "payment_bank_transfer", "payment_paypal", "payment_invoice", "payment_voucher",
    "payment_details", "gtin", "custom_seller_identifier", "action",
)

# Fixed values of every listing row.
LISTING_CONSTANTS = MappingProxyType({
    "condition": "new",
    "transport_type1": True,
    "transport_type1_provider": "Post/DHL",
    "transport_type1_price_cents": 290,
    "transport_type1_number": 9,
    "transport_details": "",
    "unified_transport": True,
    "payment_bank_transfer": True,
    "payment_paypal": True,
    "payment_invoice": False,
    "payment_voucher": True,
    "payment_details": "",
})

# Listing title layout: author prefix, title, then form, audiobook mark and EAN.
TITLE_TEMPLATE = "%Author%Title (%ProductForm%AudioBook%ProductReference)"

# Listing body layout for physical products; whitespace runs collapse after filling.
CONTENT_TEMPLATE = """
                  %DistinctiveTitle%Author<p>
                    %ProductLanguage
                    %NumberOfPages
                    %PublicationDate
                    %AudioBook
                    %PublisherName
                    %ProductForm
                    %ProductReference%PrintOnDemand
                </p>
                <p>
                    %Blurb
                 </p>"""

# Listing body layout for digital products.
DIGITAL_TEMPLATE = "%DistinctiveTitle%Author<p>%PublicationDate%PublisherName%ProductForm%ProductReference</p>%Blurb"

# Fragment per placeholder; a fragment is left out when its value is empty, zero or false.
FRAGMENT_TEMPLATES = MappingProxyType({
    "DistinctiveTitle": "<h3>%s</h3>",
    "Author": "<p>von <b>%s</b></p>",
    "ProductLanguage": "%s, ",
    "NumberOfPages": "%s Seiten, ",
    "PublicationDate": "%s, ",
    "PublisherName": "%s, ",
    "ProductForm": "%s, ",
    "ProductReference": "EAN %s",
    "Blurb": "<p><b>Beschreibung</b></p><p>%s</p>",
    "AudioBook": "Hörbuch, ",
    "PrintOnDemand": ", Print On Demand",
})


@dataclass(frozen=True)
class Profile:
    """All tunable rules of import and export, with the marketplace defaults."""

    # eligibility (filter_eligible)
    availability_statuses: tuple = (20, 21, 23)
    eligible_forms: tuple = ("BA", "BB", "BC", "BG", "BH", "BI", "BP", "BZ", "AC", "DA", "AI", "VI", "VO", "ZE",
                             "DG", "PC")
    notification_types: tuple = ("03", "05")
    deletion_notification: str = "05"
    banned_audiences: tuple = (16, 17, 18)
    min_price: Decimal = Decimal("0.99")
    max_price: Decimal = Decimal("10000.00")
    # feed reading
    currency: str = "EUR"
    country: str = "DE"
    price_types: tuple = ("04", "02")
    identifier_priority: tuple = ("15", "03", "02")
    default_language: str = "ger"
    subject_scheme: str = "26"
    # classification
    digital_forms: tuple = ("AC", "DB", "DA", "AI", "VI", "VO", "ZE", "00")
    audiobook_forms: tuple = ("AC", "DB", "DA", "AI")
    audiobook_subjects: tuple = (5100, 5899)
    audiobook_category: int = 117
    audiobook_label: str = "Hörbuch"
    print_on_demand_status: int = 23
    # maps and lists
    form_labels: MappingProxyType = FORM_LABELS
    form_categories: MappingProxyType = FORM_CATEGORIES
    language_labels: MappingProxyType = LANGUAGE_LABELS
    month_names: tuple = GERMAN_MONTHS
    blocklist: MappingProxyType = BLOCKLIST
    forbidden_characters: MappingProxyType = FORBIDDEN_CHARACTERS
    # rendering
    listing_fields: tuple = LISTING_FIELDS
    listing_constants: MappingProxyType = LISTING_CONSTANTS
    title_template: str = TITLE_TEMPLATE
    content_template: str = CONTENT_TEMPLATE
    digital_template: str = DIGITAL_TEMPLATE
    fragment_templates: MappingProxyType = FRAGMENT_TEMPLATES
    title_max_bytes: int = 200
    description_max_bytes: int = 9000
    cover_base_url: str = "http://media.example.com/"
    # media manifests
    media_sizes: tuple = ("original", "xl", "large", "middle", "small")
    media_types: MappingProxyType = field(
        default_factory=lambda: MappingProxyType({"CBILD": "front_url", "ABILD": "extra_url", "RUECK": "back_url"}))
    # file handling
    retry_limit: int = 3
    retry_cooldown_hours: int = 20
    test_file_marker: str = "TTUPD"
    export_chunk_rows: int = 20000
    dry_run_rows: int = 1000
    # As-written mode: reproduce the original application's results where its code defeats its own intent
    # (ISBN-10s stay unconverted, no language or secondary-subject fallback, staged deletes ignored, deletes
    # staged only for listings created after the watermark, rollback leaves deletes as they are).
    literal: bool = False


DEFAULT_PROFILE = Profile()
