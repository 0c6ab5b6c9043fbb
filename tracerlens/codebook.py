"""Vocabularies of the graduate tracer questionnaire.

Every value here is an answer text, label or rule word that the form and the
reports use verbatim. They are data, not logic: operators take them as
default arguments, so another survey can pass its own lists.
"""

from __future__ import annotations

# Status answers of the form, in report column order, with their short labels.
STATUS_SHORT = {
    "Bekerja (Full time/Part time)": "Bekerja",
    "Wiraswasta": "Wiraswasta",
    "Tidak kerja tetapi sedang mencari kerja": "Sedang Mencari Kerja",
    "Melanjutkan Pendidikan": "Studi Lanjut",
    "Belum memungkinkan bekerja": "Belum Memungkinkan Bekerja",
    "Tidak kerja tetapi tidak mencari kerja": "Tidak Mencari Kerja",
}
EMPLOYED = "Bekerja (Full time/Part time)"
SELF_EMPLOYED = "Wiraswasta"
# "Working" graduates: employed or self-employed.
WORKING = (EMPLOYED, SELF_EMPLOYED)

# Job-search answers that are kept as they are; anything else becomes OTHER.
ACTIVE_SEARCH_ANSWERS = (
    "Tidak",
    "Tidak, tapi saya sedang menunggu hasil lamaran kerja",
    "Ya, saya akan mulai bekerja dalam 2 minggu kedepan",
    "Ya, tapi saya belum pasti akan bekerja dalam 2minggu kedepan",
)
# Study funding answers that are kept as they are.
FUNDING_ANSWERS = (
    "Biaya Sendiri/Keluarga",
    "Beasiswa ADIK",
    "Beasiswa BIDIKMISI",
    "Beasiswa PPA",
    "Beasiswa AFIRMASI",
    "Beasiswa Perusahaan/Swasta",
)
OTHER = "Lainnya"

# Job-search channels a form answer may list, several joined by ", ".
SEARCH_CHANNELS = (
    "Melalui iklan di koran/majalah, brosur",
    "Melamar ke perusahaan tanpa mengetahui lowongan",
    "Pergi ke bursa/pameran kerja",
    "Mencari lewat internet/iklan online/milis",
    "Dihubungi oleh perusahaan",
    "Melalui relasi (dosen, orang tua, saudara, teman)",
    "Membangun bisnis sendiri",
    "Melalui penempatan kerja atau magang",
    "Lainnya",
)

# Monthly income bands of the form, in order, and a representative amount in
# rupiah for each (band midpoint; the open bands use their bound).
INCOME_BANDS = (
    "< Rp. 1.000.000",
    "Rp. 1.000.001 - Rp. 2.000.000",
    "Rp. 2.000.001 - Rp. 3.000.000",
    "Rp. 3.000.001 - Rp. 4.000.000",
    "Rp. 4.000.001 - Rp. 5.000.000",
    "Rp. 5.000.001 - Rp. 6.000.000",
    "Rp. 6.000.001 - Rp. 7.000.000",
    "Rp. 7.000.001 - Rp. 8.000.000",
    "> Rp. 8.000.001",
)
INCOME_AMOUNTS = (
    1_000_000, 1_500_000, 2_500_000, 3_500_000, 4_500_000,
    5_500_000, 6_500_000, 7_500_000, 8_000_000,
)

# Employer classes, and the ordered keyword rules that assign them to the
# free-text employer answer (lower-cased substrings, no word boundaries).
EMPLOYER_CLASSES = (
    "Perusahaan Swasta",
    "lainnya",
    "Wiraswasta/perusahaan sendiri",
    "Instansi Pemerintah",
    "BUMN/BUMD",
    "Organisasi non-profit/Lembaga Swadaya Masyarakat",
    "Institusi/Organisasi Multilateral",
)
GOVERNMENT_WORDS = ("pemerintah", "badan gizi", "dinas", "kementerian")
NONPROFIT_WORDS = ("non-profit", "lsm", "yayasan")
STATE_OWNED_VETO = ("wiraswasta", "usaha")
STATE_OWNED_WORDS = ("bumn", "bumd", "pertamina", "pln", "bni", "mandiri")
STATE_BANK_WORDS = ("bri", "btn")
MULTILATERAL_WORDS = ("multilateral",)
OWN_BUSINESS_WORDS = (
    "wiraswasta", "wirausaha", "usaha sendiri", "jualan", "warung", "founder",
    "kerja sendiri", "mandiri", "freelance", "creator", "online",
)
PRIVATE_WORDS = (
    "apotek", "bank", "bengkel", "cv", "ekspedisi", "f&b", "fnb", "hiburan",
    "hospitality", "kilang", "klinik", "konsultan", "kontraktor", "lawyer",
    "marketing", "notaris", "perusahaan", "pramuniaga", "pt", "ritel", "salon",
    "skincare", "smelter", "swasta", "tambang", "tatto", "teknisi",
    "telekomunikasi", "toko",
)
PUBLIC_EDUCATION_WORDS = ("sekolah", "universitas", "guru", "dosen", "pendidikan")

# Campus of a study program: first case-sensitive hit in the program text.
CAMPUS_RULES = (
    ("Kapuas Hulu", "PDD Kapuas Hulu"),
    ("Sanggau", "PSDKU Sanggau"),
    ("Sukamara", "PSDKU Sukamara"),
)
MAIN_CAMPUS = "Kampus Utama"

# Department repair: fisheries rows that carry the civil engineering program.
REPAIR_DEPARTMENT_FROM = "Ilmu Kelautan dan Perikanan"
REPAIR_PROGRAM = "Teknik Sipil"
REPAIR_DEPARTMENT_TO = "Teknik Sipil dan Perencanaan"

# Wait bands for months to first job.
WAIT_BANDS = ("Kurang dari 3 Bulan", "3 - 6 Bulan", "6 - 12 Bulan", "Lebih dari 12 Bulan")
WAIT_UNKNOWN = "Unknown"

# Competency battery: (item label, column stem, header keywords), in codebook order.
COMPETENCIES = (
    ("Etika Profesional", "ethics", ("etika",)),
    ("Keahlian Bidang Ilmu", "expertise", ("keahlian", "bidang ilmu")),
    ("Bahasa Inggris", "english", ("inggris", "english")),
    ("Teknologi Informasi", "it", ("teknologi", "informasi")),
    ("Komunikasi Efektif", "communication", ("komunikasi",)),
    ("Kerja Sama Tim", "teamwork", ("kerja sama", "kerjasama", "tim")),
    ("Pengembangan Diri", "development", ("pengembangan",)),
)
# Mastery labels of competency codes 1 to 5.
MASTERY_LABELS = (
    "Tidak Menguasai", "Kurang Menguasai", "Menguasai", "Cukup Menguasai", "Sangat Menguasai",
)
# Competency answer labels and their scores, in the order they are tried.
COMPETENCY_LABEL_SCORES = (
    ("sangat menguasai", 5), ("cukup menguasai", 4), ("menguasai", 3),
    ("kurang menguasai", 2), ("tidak menguasai", 1),
    ("sangat tinggi", 5), ("tinggi", 4), ("cukup", 3), ("rendah", 2), ("sangat rendah", 1),
    ("sangat besar", 5), ("besar", 4), ("sedang", 3), ("kecil", 2), ("sangat kecil", 1),
    ("sangat baik", 5), ("baik", 4),
)

# Teaching methods: (column stem, report label), in questionnaire order.
METHODS = (
    ("lecture", "Perkuliahan"),
    ("demo", "Demonstrasi"),
    ("research", "Riset / Proyek"),
    ("internship", "Magang"),
    ("lab", "Praktikum"),
    ("fieldwork", "Kerja Lapangan"),
    ("discussion", "Diskusi"),
)
# Emphasis labels and scores, in the order they are tried.
EMPHASIS_LABEL_SCORES = (
    ("Sangat Besar", 5), ("Besar", 4), ("Cukup Besar", 3), ("Kurang Besar", 2),
    ("Tidak Sama Sekali", 1),
)
# Method categories by lower bound (inclusive), highest first.
METHOD_CATEGORIES = ((4.5, "Sangat Besar"), (3.5, "Besar"), (2.5, "Cukup"), (1.5, "Kurang"))
METHOD_CATEGORY_FLOOR = "Sangat Kurang"
# Teaching dimensions and the methods they average.
DIMENSIONS = (
    ("Dimensi Praktik (Vocational Core)", ("fieldwork", "internship", "lab")),
    ("Dimensi Teori & Akademik", ("lecture", "discussion")),
    ("Dimensi Riset", ("research",)),
)
DIMENSION_CATEGORIES = ((4.0, "Dominan Utama"), (3.7, "Pendukung Kuat"))
DIMENSION_CATEGORY_FLOOR = "Area Pengembangan"

# Whether a job fits the field and level of study, and why it does not.
RELATED_FIELD = ("Sangat Erat", "Erat", "Cukup Erat")
UNRELATED_FIELD = ("Kurang Erat", "Tidak Sama Sekali")
SAME_LEVEL = "Tingkat yang Sama"
NO_MISMATCH = "Pertanyaan tidak sesuai; pekerjaan saya sudah sesuai"

# Typed counts that mean none, lower case.
NONE_WORDS = ("tidak ada", "belum")

# Geography: the home province, its capital, and province name fixes.
HOME_PROVINCE = "Kalimantan Barat"
HOME_TOTAL_LABEL = "Total Kalbar"
CAPITAL = "Pontianak"
PROVINCE_NAME_FIXES = {"DI YOGYAKARTA": "DAERAH ISTIMEWA YOGYAKARTA"}
# Whole typed answers that mean a province, lower case.
PROVINCE_SHORT_FORMS = {"kalbar": "Kalimantan Barat", "di yogyakarta": "Daerah Istimewa Yogyakarta"}
# Regency prefixes removed before matching, longest first.
REGENCY_PREFIXES = ("Kabupaten", "Kab.", "Kab", "Kota")
# Marker colour ramp end points (light sky blue to dark blue).
MARKER_COLOUR_LOW = (135, 206, 235)
MARKER_COLOUR_HIGH = (0, 0, 139)

# Student numbers typed by many different alumni; their rows are all kept.
EXEMPT_STUDENT_IDS = ("3200000000",)

# Personal columns of the raw export.
PERSONAL_COLUMNS = (
    "submitted_at", "email", "name", "student_id", "phone", "national_id",
    "tax_id", "supervisor_name", "supervisor_contact",
)
# Columns removed by the early de-identification step.
DROPPED_EARLY = ("submitted_at", "email", "name", "phone", "national_id")

# Non-personal columns of the response contract, in their fixed order.
CONTRACT_COLUMNS = (
    "response_id", "grad_year", "department", "program_raw", "status", "claim_6m",
    "wait_months", "income_band", "province", "city", "employer_raw", "owner_role",
    "workplace_level_raw", "further_funding", "funding_raw", "field_relevance", "level_fit",
    "acq_ethics", "acq_expertise", "acq_english", "acq_it", "acq_communication",
    "acq_teamwork", "acq_development",
    "req_ethics", "req_expertise", "req_english", "req_it", "req_communication",
    "req_teamwork", "req_development",
    "m_lecture", "m_demo", "m_research", "m_internship", "m_lab", "m_fieldwork",
    "m_discussion",
    "search_start", "search_channels", "n_applied", "n_replied", "n_interviews",
    "active_search_raw", "mismatch_reasons",
)

# Questions of the survey form as workbook headers, in form order, and the response columns their
# answers belong to. A header that occurs twice asks for two things: competencies first as acquired,
# then as required, and the study programme first of the college, then of further study.
WORKBOOK_QUESTIONS = {
    "Timestamp": ("submitted_at",),
    "Alamat Email": ("email",),
    "Nama Lengkap Alumni": ("name",),
    "Nomor Induk Mahasiswa (NIM)": ("student_id",),
    "No. HP / WA": ("phone",),
    "NIK": ("national_id",),
    "Tahun Lulus": ("grad_year",),
    "Jurusan": ("department",),
    "Program Studi": ("program_raw", "further_program"),
    "No. NPWP (Jika ada)": ("tax_id",),
    "Nama Tempat Kerja (Jika sudah bekerja)": ("company_name",),
    "Nama Atasan Langsung": ("supervisor_name",),
    "Kontak Atasan (Email/Telepon)": ("supervisor_contact",),
    "Status Anda saat ini?": ("status",),
    "Apakah Anda mendapat pekerjaan <=6 bulan setelah lulus?": ("claim_6m",),
    "Berapa bulan hingga mendapat pekerjaan? (angka, 1 tahun = 12 bulan)": ("wait_text",),
    "Berapa bulan hingga mendapat pekerjaan? (angka, 1 tahun = 12 bulan) rev2": ("wait_months",),
    "Rata-rata pendapatan per bulan?": ("income_band",),
    "Provinsi": ("province_raw",),
    "Provinsi rev": ("province",),
    "Kota/Kabupaten": ("city_raw",),
    "Kota/Kabupate rev": ("city",),
    "Jenis instansi/perusahaan tempat bekerja sekarang?": ("employer_raw",),
    "Nama kantor tempat Anda bekerja?": ("office_name",),
    "Jika berwiraswasta, jabatan Anda?": ("owner_role",),
    "Tingkat tempat kerja Anda?": ("workplace_level_raw",),
    "Sumber biaya": ("further_funding",),
    "Perguruan Tinggi": ("further_institution",),
    "Tanggal Masuk (Contoh: 1 Maret 2024)": ("further_start",),
    "Sumber dana kuliah (bukan studi lanjut)": ("funding_raw",),
    "Keeratan bidang studi dengan pekerjaan?": ("field_relevance",),
    "Tingkat pendidikan yang sesuai untuk pekerjaan saat ini?": ("level_fit",),
    "Etika": ("acq_ethics", "req_ethics"),
    "Keahlian bidang ilmu": ("acq_expertise", "req_expertise"),
    "Bahasa Inggris": ("acq_english", "req_english"),
    "Penggunaan Teknologi Informasi": ("acq_it", "req_it"),
    "Komunikasi": ("acq_communication", "req_communication"),
    "Kerjasama Tim": ("acq_teamwork", "req_teamwork"),
    "Pengembangan diri": ("acq_development", "req_development"),
    "Perkuliahan": ("m_lecture",),
    "Demonstrasi": ("m_demo",),
    "Partisipasi dalam proyek riset": ("m_research",),
    "Magang": ("m_internship",),
    "Praktikum": ("m_lab",),
    "Kerja Lapangan": ("m_fieldwork",),
    "Diskusi": ("m_discussion",),
    "Kapan mulai mencari pekerjaan?": ("search_start",),
    "Cara mencari pekerjaan (boleh lebih dari satu)": ("search_channels",),
    "Jumlah lamaran sebelum kerja pertama?": ("n_applied_raw",),
    "Jumlah instansi yang merespon lamaran?": ("n_replied_raw",),
    "Jumlah undangan wawancara?": ("n_interviews_raw",),
    "Jumlah lamaran sebelum kerja pertama? rev": ("n_applied",),
    "Jumlah instansi yang merespon lamaran? rev": ("n_replied",),
    "Jumlah undangan wawancara? rev": ("n_interviews",),
    "Aktif mencari kerja 4 minggu terakhir?": ("active_search_raw",),
    "Jika pekerjaan tidak sesuai pendidikan, mengapa mengambilnya?": ("mismatch_reasons",),
}
